"""Texts of common short licences and standard notices for longer ones, keyed by SPDX identifier.

The full texts of long licences are matched by digest. Any DataFrame with ``licence`` and ``text`` columns can be used
as the catalogue instead.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"

MIT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC_GRANT = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_BSD_CONDITIONS = """\
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_AUTHOR_ENDORSEMENT = """
3. The name of the author may not be used to endorse or promote products derived from this software without specific
prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_ZLIB = """\
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.

3. This notice may not be removed or altered from any source distribution.
"""

_APACHE_NOTICE = """\
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at
"""
_APACHE_TERMS = """
http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

_GPL_NOTICE = """\
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version.
"""

_MPL_NOTICE = """\
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

#: Licence texts and official notices.
LICENCE_TEXTS = {
    "0BSD": [_ISC_GRANT + _ISC_DISCLAIMER],
    "Apache-2.0": [_APACHE_NOTICE + _APACHE_TERMS, _APACHE_NOTICE],
    "BSD-2-Clause": [_BSD_CONDITIONS + _BSD_DISCLAIMER],
    "BSD-3-Clause": [
        _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
        _BSD_CONDITIONS + _BSD_AUTHOR_ENDORSEMENT + _BSD_DISCLAIMER,
    ],
    "GPL-2.0-or-later": [_GPL_NOTICE.format(2)],
    "GPL-3.0-or-later": [_GPL_NOTICE.format(3)],
    "ISC": [_ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER],
    "MIT": [MIT],
    "MPL-2.0": [_MPL_NOTICE],
    "Zlib": [_ZLIB],
}

#: Output of ``compute_licence_digests`` for the official texts of long licences. Regenerate if normalisation changes.
#: Entries with three digests cover the full text, the text without the "how to apply" appendix, and that shorter text
#: without its closing line. A GNU licence text alone does not grant use under later versions.
LICENCE_DIGESTS = {
    "Apache-2.0": [
        "c25c8425664d67d12d093c218833ba77ff50ea115ce3679293b6934b99556d15",
        "e89288ed745dd888f6bf44690d35589fd05286b9bbc1ae9c86e4b04c30e2e072",
        "a62f76ef0b216a860242941c33519f45af2a4790afad0f345406cf8baacdabaa",
    ],
    "Artistic-1.0-Perl": [
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c"
    ],
    "CC0-1.0": ["a83267b03cb06d3ee8c8c3d1ae130169e4e84dd674f92a5b455b04eaf444821b"],
    "GFDL-1.2-only": [
        "14d7cb1f2f4ab09c5b38733a11c56491926bbc58cc236c129d09cbcf088a7325"
    ],
    "GFDL-1.3-only": [
        "2eb68d3aa5766687531e81d62cf23da9b0d5570c3ccad7ae77ef0453014de39a"
    ],
    "GPL-1.0-only": [
        "d828d70838f7937ae3f952000f5d230fbd5428a1459337149419ff080fe0b027",
        "0939bd7518c3a8cb44a4d826eef82f243b88534aaa69624ef4d05835e92bd7f5",
        "1bbc413a3f1b9b22f99c73b34beed9e051e75a3d73072791e39840062c2b28be",
    ],
    "GPL-2.0-only": [
        "ec3d209b9612d76b180bad8548b562940324fefab479f689a90769fd1ac99d7f",
        "2e01bf56372714460693056fa3528848dc6354fcbdd16191c3d6980161d6cbb0",
        "d0c1803ab9db70aec917e9d0d229be9f88d4b559bffc7334ddacdd18e4f084fa",
    ],
    "GPL-3.0-only": [
        "a5eb962472ce66f97408775f36cee1db114647784a50b9f63aa121cfb16c459e",
        "907eeae0147de1368df9acfca3c6a6452a985622ad09e65e904be9a74ed46396",
        "d40d3147369fa54395a0eb2503364dac4c1969ad7f1079228736d8b59b2a765a",
    ],
    "LGPL-2.0-only": [
        "b52c52caeeec187e542bb72773615124aa970146f02b339eeaad118bab3e330a",
        "49d9ceecefca00eb05373c1f66d5826a0c3071ce469ac27ff7dfb50153e9d098",
        "fd742490c876207ba60eda2255c5898ee34dbe0c5639416c2af6b94f21c6e9b5",
    ],
    "LGPL-2.1-only": [
        "fd58a1b985a3221582f02cc210ab8762404c72903d1bd4150b0fce9d7f153132",
        "dd627a46666a800d1e9068037baf2f4d6c8dd28f161bc00b316426563d51136d",
        "cf6186a13ffc54f038ae6ac58dafc06098c6e3457174c76664968ec27e242900",
    ],
    "LGPL-3.0-only": [
        "3fd8c609ab9d50abd8cf8a51de58489cc08be69be96b0cae8e720ee4670ed12a"
    ],
    "MPL-1.1": ["d340c8c1aa4deb8ccbbafeae6f90b6c2186e24735ce6d5ad3b63f30d7c75b460"],
    "MPL-2.0": ["b7ece7659c1de403fb19e9d54a59a8fa2acd1cfaa6da7920e226fe84c3a4cf3a"],
}

#: Licence aliases used in titles and one-line notices, in addition to the SPDX identifier.
LICENCE_NAMES = {
    "0BSD": ["BSD Zero Clause"],
    "AGPL-3.0-only": [
        "GNU Affero General Public License, version 3",
        "AGPL-3.0",
        "AGPLv3",
    ],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["2-Clause BSD"],
    "BSD-3-Clause": ["3-Clause BSD"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC-BY-NC-ND-4.0": [
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International"
    ],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"
    ],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPL-2.0", "GPLv2"],
    "GPL-2.0-or-later": ["GNU General Public License, version 2 or later"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GPL-3.0", "GPLv3"],
    "GPL-3.0-or-later": ["GNU General Public License, version 3 or later"],
    "ISC": [],
    "LGPL-3.0-only": [
        "GNU Lesser General Public License, version 3",
        "LGPL-3.0",
        "LGPLv3",
    ],
    "MIT": ["MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "Zlib": [],
}

#: Opening phrases of one-line notices.
_NOTICE_PREFIXES = (
    "Distributed under",
    "Licensed under",
    "Released under",
    "SPDX-License-Identifier:",
    "This project is licensed under",
    "This work is licensed under",
)


def known_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue as rows of ``licence`` and either ``text`` or ``canonical_digest``.

    Includes each licence text with and without a title, plus the one-line notices.
    """
    records = [
        {"licence": licence, "text": text} for licence, text in _iter_text_variants()
    ]
    records += [
        {"licence": name, "canonical_digest": digest}
        for name, digests in LICENCE_DIGESTS.items()
        for digest in digests
    ]
    fields = "licence: string, text: string, canonical_digest: string"
    rows = from_json(lit(json.dumps(records)), f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).select(inline(rows))


def _iter_text_variants() -> Iterator[tuple[str, str]]:
    yield ALL_RIGHTS_RESERVED_ID, "All rights reserved."
    for licence, names in LICENCE_NAMES.items():
        # Only Creative Commons notices use the article "a". With spaces removed, "a GPL" would collide with "AGPL".
        articles = ("", "the ", *["a "] * licence.startswith("CC"))
        suffixes = ("", " License")
        titles = list(map("".join, product(articles, (licence, *names), suffixes)))
        yield from (
            (licence, f"{prefix} {title}.")
            for prefix in _NOTICE_PREFIXES
            for title in titles
        )
        yield from (
            (licence, f"{title}\n\n{text}")
            for title in ("", *titles)
            for text in LICENCE_TEXTS.get(licence, [])
        )
