"""Test license scanning on notices that the classifier was not trained on."""

import pytest

from lodgeflow.llm import licenses
from tests.llm.support import (
    create_test_df,
    make_edge_case_rows,
    prose,
    read_sample_rows,
)
from tests.support import assert_same_rows

# Synthetic notices, none of which matches a template verbatim.
LICENSE_BY_NOTICE = {
    "(c) 2011 Example Corp. Released under the MIT license; see COPYING.": "MIT",
    "Copyright Example. All rights reserved. Licensed under the Apache License.": "Apache",
    "This tool is distributed under the GNU General Public License, version 2.": "GPL",
    "The bindings are available under the GNU Lesser General Public License.": "LGPL",
    "LICENSED UNDER THE GNU AFFERO GENERAL PUBLIC LICENSE": "AGPL",
    "Photos licensed under CC BY 2.0 unless noted.": "CC-BY",
    "Text is available under CC BY-SA 3.0; other terms may apply.": "CC-BY-SA",
    "Slides licensed under CC BY-NC-SA 2.5": "CC-BY-NC",
    "// SPDX-License-Identifier: BSD-2-Clause": "BSD",
    "© 1999 Example Press. All rights reserved.": "proprietary",
    "Licensed under the Frobnicator License, Version 2.0.": "unknown",
    "She lost her license after the race was released under protest.": "unknown",
    "We reserved all the tables on the right.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    corpus = (
        [(i, prose(i, 30)) for i in range(300)]
        + list(enumerate(LICENSE_BY_NOTICE))
        + make_edge_case_rows()
    )
    return licenses.train_license_model(create_test_df(spark, corpus))


def test_sample_documents(spark, sample_dir):
    family_by_keyword = {
        "Apache": "Apache",
        "BY-NC": "CC-BY-NC",
        "GNU General": "GPL",
        "MIT Lic": "MIT",
    }
    family_by_keyword["All rights reserved"] = "proprietary"
    expected = [
        (
            doc_id,
            ",".join(
                family
                for keyword, family in family_by_keyword.items()
                if keyword in (text or "")
            ),
        )
        for doc_id, text in read_sample_rows(sample_dir)
    ]
    actual = licenses.query_scan_licenses(spark, sample_dir)
    assert_same_rows(actual.select("doc_id", "families"), expected)


def test_classifies_unseen_notices_and_hard_negatives(spark, model):
    rows = [
        (i, f"{prose(i)}\n{notice}\n{prose(-i)}")
        for i, notice in enumerate(LICENSE_BY_NOTICE)
    ]
    actual = (
        licenses.scan_licenses(create_test_df(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        dict(zip(LICENSE_BY_NOTICE, (row.license for row in actual)))
        == LICENSE_BY_NOTICE
    )


def test_scans_every_paragraph_of_long_document(spark, model):
    text = (
        "All rights reserved.\n" + "kalo\n" * 20_000 + "Released under the MIT License."
    )
    actual = licenses.scan_licenses(create_test_df(spark, [(1, text)]), model).first()
    assert [(n.paragraph, n.family) for n in actual.notices] == [
        (0, "proprietary"),
        (20_001, "MIT"),
    ]
    assert all(0.5 < n.probability < 1 and n.similarity == 1 for n in actual.notices)


def test_notice_below_similarity_threshold_is_reported_without_setting_license(
    spark, model
):
    documents = create_test_df(
        spark, [(1, "intro\n\nReleased under\nthe MIT License.")]
    )
    actual = licenses.scan_licenses(
        documents, model, 1.1, paragraph_break="\n\n"
    ).first()
    assert (actual.license, actual.families, actual.notices[0][:2]) == (
        "unknown",
        [],
        (1, "MIT"),
    )


def test_edge_case_rows_have_unknown_license(spark, model):
    actual = licenses.scan_licenses(create_test_df(spark, make_edge_case_rows()), model)
    assert_same_rows(
        actual, [(doc_id, [], [], "unknown") for doc_id, _ in make_edge_case_rows()]
    )


def test_empty_input(spark):
    empty_df = create_test_df(spark, [])
    assert (
        licenses.scan_licenses(
            empty_df, licenses.train_license_model(empty_df)
        ).collect()
        == []
    )
