"""Reference texts used to train the licence classifier and confirm its predictions."""

# Common names for each licence family.
LICENSE_NAMES = {
    "MIT": ["MIT License", "Expat License"],
    "ISC": ["ISC License"],
    "BSD": [
        "BSD License",
        "BSD 3-Clause License",
        "BSD 2-Clause License",
        "BSD-style license",
    ],
    "Apache": ["Apache License, Version 2.0", "Apache 2.0 License", "Apache License"],
    "MPL": ["Mozilla Public License, v. 2.0", "MPL 2.0"],
    "GPL": [
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL 2.0",
        "GPL 3.0",
        "GPLv2",
        "GPLv3",
    ],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL", "LGPL 2.1", "LGPL 3.0"],
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL 3.0"],
    "GFDL": ["GNU Free Documentation License", "GFDL 1.3"],
    "CC-BY": [
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA": [
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike License",
    ],
    "CC-BY-ND": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives License"],
    "CC-BY-NC": [
        "CC BY-NC 4.0",
        "CC BY-NC 3.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial License",
    ],
    "public-domain": ["CC0 1.0", "Unlicense"],
}

# Sentence templates that grant a licence by name.
GRANT_TEMPLATES = [
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "Distributed under the terms of the {}.",
    "Text is available under the {}.",
    "SPDX-License-Identifier: {}",
]

# Standard clauses from the licence texts and their recommended notices.
CLAUSES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction.",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
        "SPDX-License-Identifier: MIT",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted.",
        "SPDX-License-Identifier: ISC",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License.",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation.",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation.",
    ],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation.",
    ],
    "GFDL": [
        "Permission is granted to copy, distribute and/or modify this document under the terms of "
        "the GNU Free Documentation License.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited. Proprietary and confidential.",
    ],
}

# Synthetic sentences that use licence vocabulary without granting a licence.
HARD_NEGATIVES = [
    "She studied at MIT and holds a driving license.",
    "The Apache web server was released in a new version.",
    "The general public has rights under the law.",
    "All seats are reserved for members.",
    "The bar is licensed under the terms of the local act.",
    "He was released under the following conditions.",
    "Send it by mail and put me in CC.",
    "GNU tools run on BSD and are published by a foundation.",
    "Permission was granted to use the hall free of charge.",
    "This work is creative and subject to change without notice.",
    "The domain is available to the public.",
]

# Sentence templates that mention a licence without granting it.
MENTION_TEMPLATES = [
    "Some people dislike the {}.",
    "What is the {}?",
    "A history of the {} and its authors.",
]
