"""Brute-force reference implementations of the corpus operators in plain Python."""

import re
from collections import Counter, defaultdict

from xxhash import xxh64_intdigest

NULLS_LAST_KEY = float("inf")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def blank_split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def simhash(text, size=3):
    words = blank_split(ascii_lower(text))
    starts = range(max(1, len(words) - size + 1)) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42) for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def group_by_hamming_distance(fingerprints, max_distance):
    """Map each fingerprint to its connected component (a frozenset) by pairwise comparison."""
    unvisited, groups = set(fingerprints), {}
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbors = {
                other
                for other in unvisited
                if (member ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            members += neighbors
        groups.update(dict.fromkeys(members, frozenset(members)))
    return groups


def group_by_simhash(rows, size=3, max_distance=3):
    hashed = [(doc_id, simhash(text, size)) for doc_id, text in rows]
    groups = group_by_hamming_distance([value for _, value in hashed], max_distance)
    ids = defaultdict(set)
    for doc_id, value in hashed:
        ids[groups[value]].add(doc_id)
    return [
        (i, value, min(ids[groups[value]] - {None}, default=None))
        for i, value in hashed
    ]


def remove_repeated_spans(rows, size=50):
    """Return ``(doc_id, n_bytes, removed spans, remaining bytes)`` for each row."""
    encoded = [
        (i, NULLS_LAST_KEY if i is None else i, (text or "").encode())
        for i, text in rows
    ]
    first_seen = {}
    for _, rank, data in sorted(encoded, key=lambda row: row[1]):
        for start in range(len(data) - size + 1):
            first_seen.setdefault(data[start : start + size], rank)
    results = []
    for doc_id, rank, data in encoded:
        mask = bytearray(len(data))
        for start in range(len(data) - size + 1):
            if first_seen[data[start : start + size]] < rank:
                mask[start : start + size] = b"\1" * size
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(b for b, masked in zip(data, mask) if not masked),
            )
        )
    return results


def benchmark_overlap(rows, items, size=10):
    """Return ``(doc_id, n_words, n_hit, matched item IDs)`` for each row."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = alphanumeric_words(text)
        for start in range(max(1, len(words) - size + 1) if words else 0):
            ngram_index[tuple(words[start : start + size])].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    results = []
    for doc_id, text in rows:
        words = alphanumeric_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


def common_prefix_length(left, right):
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def find_base_secrets(text):
    """Return ``(kind, start, end)`` for each secret, sorted by start offset, then rule order."""
    assign = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assign, re.ASCII | re.IGNORECASE), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda span: span[1])


def compute_text_metrics(text):
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)``."""
    words = blank_split(text)
    lines = [line for line in (text or "").split("\n") if blank_split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
