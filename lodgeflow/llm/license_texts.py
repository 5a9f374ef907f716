"""Training data for the license classifier: the standard public notices of each family."""

# License names used in one-line notices, by family.
LICENSE_NAMES = {
    "MIT": ("the MIT License", "the MIT Licence", "the Expat License"),
    "ISC": ("the ISC License",),
    "BSD": ("the BSD License", "the BSD 3-Clause License", "a BSD-style license"),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache License",
        "the Apache 2.0 License",
    ),
    "MPL": (
        "the Mozilla Public License",
        "the Mozilla Public License, v. 2.0",
        "MPL 2.0",
    ),
    "GPL": (
        "the GNU General Public License",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "the GPLv3",
    ),
    "LGPL": ("the GNU Lesser General Public License", "the GNU LGPL", "the LGPLv3"),
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL", "the AGPLv3"),
    "CC-BY": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 License",
    ),
    "public-domain": ("CC0 1.0", "the Unlicense"),
}

# Sentence templates to format with a license name.
NOTICE_PHRASES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "Available under {}.",
    "This work is licensed under {}.",
    "Under the terms of {}.",
)

# Standard headers, characteristic sentences and SPDX tags of the licenses themselves.
LICENSE_PASSAGES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
        "SPDX-License-Identifier: MIT",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        "SPDX-License-Identifier: ISC",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL-2.1",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
        "This work is in the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced without the prior written permission",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "Proprietary and confidential",
    ),
}

# Hard negatives for the "unknown" class: licenses outside the known families, and text that uses
# licensing terms without granting a license.
OTHER_LICENSE_NAMES = (
    "the Eclipse Public License",
    "the Artistic License, Version 2.0",
    "the Boost Software License",
    "the Open Font License",
    "the Common Development and Distribution License",
    "the European Union Public License, version 1",
    "the GNU Free Documentation License",
    "the zlib License",
    "a separate agreement",
)
HARD_NEGATIVES = (
    "A driving license is required to rent the car.",
    "The restaurant is licensed to serve wine.",
    "All seats are reserved, and all rights of way are marked.",
    "They studied at MIT and wrote a thesis on human rights.",
    "The Apache web server was released in 1995.",
    "The report is available to the general public.",
    "The album was released under a different name.",
    "Permission to park here is granted free of charge.",
    "See the license file for the terms of use.",
    "The domain is public, and the software is in version 2.0.",
    "The gnu is an antelope of the open plains.",
)

TEMPLATES = {
    family: (
        *(
            phrase.format(name)
            for name in LICENSE_NAMES.get(family, ())
            for phrase in NOTICE_PHRASES
        ),
        *LICENSE_PASSAGES.get(family, ()),
    )
    for family in LICENSE_NAMES | LICENSE_PASSAGES
}
NEGATIVE_EXAMPLES = (
    *(phrase.format(name) for name in OTHER_LICENSE_NAMES for phrase in NOTICE_PHRASES),
    *HARD_NEGATIVES,
)
