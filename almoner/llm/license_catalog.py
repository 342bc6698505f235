"""Standard license texts and digests, and templates for generating one-line license notices."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = """.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
_GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version.
"""

# License id -> (category, full texts, aliases used in notices).
LICENSES: dict[str, tuple[str, list[str], list[str]]] = {
    "0BSD": (
        "public_domain",
        [_ISC_GRANT + _ISC_DISCLAIMER],
        ["BSD Zero Clause", "Zero-Clause BSD"],
    ),
    "CC0-1.0": ("public_domain", [], ["CC0", "CC0 1.0 Universal"]),
    "Unlicense": (
        "public_domain",
        ["This is free and unencumbered software released into the public domain."],
        [],
    ),
    "MIT": ("permissive", [MIT_TEXT], ["MIT License (MIT)"]),
    "ISC": ("permissive", [_ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER], []),
    "BSD-2-Clause": (
        "permissive",
        [_BSD_CONDITIONS + _BSD_DISCLAIMER],
        ["2-Clause BSD", "Simplified BSD"],
    ),
    "BSD-3-Clause": (
        "permissive",
        [_BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER],
        ["3-Clause BSD", "New BSD"],
    ),
    "Apache-2.0": (
        "permissive",
        [_APACHE_HEADER],
        ["Apache License, Version 2.0", "Apache License 2.0"],
    ),
    "MPL-2.0": (
        "copyleft",
        [_MOZILLA_HEADER],
        ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    ),
    ALL_RIGHTS_RESERVED: ("proprietary", ["All rights reserved."], []),
    **{
        f"{abbreviation}-{float(version)}": (
            "copyleft",
            [_GNU_GRANT.format(name=name, version=version)],
            [
                f"{title} {version_prefix} {version_number}"
                for title in (f"GNU {name}", f"GNU {abbreviation}", abbreviation)
                for version_prefix in ("version", "v")
                for version_number in (version, float(version))
            ],
        )
        for abbreviation, name, version in (
            ("GPL", "General Public License", "2"),
            ("GPL", "General Public License", "3"),
            ("LGPL", "Lesser General Public License", "2.1"),
            ("LGPL", "Lesser General Public License", "3"),
            ("AGPL", "Affero General Public License", "3"),
        )
    },
    **{
        f"CC-{abbreviation}-{version}": (
            category,
            [],
            [
                f"Creative Commons {name} {version} {region}"
                for region in ("", "International", "Unported")
            ],
        )
        for abbreviation, name, category in (
            ("BY", "Attribution", "permissive"),
            ("BY-SA", "Attribution-ShareAlike", "copyleft"),
            ("BY-ND", "Attribution-NoDerivatives", "restricted"),
            ("BY-NC", "Attribution-NonCommercial", "restricted"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
        )
        for version in ("3.0", "4.0")
    },
}

# Fingerprints of the normalized published text of long licenses: (license id, category, alphanumeric length, first 32
# characters, last 32 characters, digest). Additional rows cover the same text without its appendix and, for Apache,
# also without the "END OF TERMS AND CONDITIONS" line.
LONG_LICENSE_DIGESTS = (
    (
        "CC0-1.0",
        "public_domain",
        5606,
        "creativecommonslegalcodecc010uni",
        "threspecttothiscc0oruseofthework",
        "b721575ca5fb1bf68a95a5bfbee82f7452e409712204268fb6af0fa054b2d22a",
    ),
    (
        "Apache-2.0",
        "permissive",
        8275,
        "apachelicenseversion20january200",
        "onsandlimitationsunderthelicense",
        "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8",
    ),
    (
        "Apache-2.0",
        "permissive",
        7430,
        "apachelicenseversion20january200",
        "liabilityendoftermsandconditions",
        "108472c690cd6c30d0f89b9d8902ac6eae5a43c1cf01710dc5389b04dada733a",
    ),
    (
        "Apache-2.0",
        "permissive",
        7407,
        "apachelicenseversion20january200",
        "uchwarrantyoradditionalliability",
        "0828cb31b87462656bc37a62b079fb7d5dd4b21049f02202c528bc5ac5c882b6",
    ),
    (
        "Artistic-1.0-Perl",
        "permissive",
        4832,
        "theartisticlicensepreambletheint",
        "tnessforaparticularpurposetheend",
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    (
        "GFDL-1.2",
        "copyleft",
        16252,
        "gnufreedocumentationlicenseversi",
        "setopermittheiruseinfreesoftware",
        "addb910c36e51ff5cf47135e4af33f21e95f6538f8d458c6b53548c348146663",
    ),
    (
        "GFDL-1.3",
        "copyleft",
        18267,
        "gnufreedocumentationlicenseversi",
        "setopermittheiruseinfreesoftware",
        "1c69351d70f093fb02eadb6f1093f8d31d33bca853fac3a726baccb111c2fc47",
    ),
    (
        "GPL-1.0",
        "copyleft",
        9677,
        "gnugeneralpubliclicenseversion1f",
        "esidentofvicethatsallthereistoit",
        "415e1cbe182c8e01d8eef529a7989e725e12684f9996e71989919c2c294624d8",
    ),
    (
        "GPL-1.0",
        "copyleft",
        7755,
        "gnugeneralpubliclicenseversion1f",
        "chdamagesendoftermsandconditions",
        "a55397f8727ae7acc389584246534d95bed1ac7c8d39baeafa4eccdb4c20637b",
    ),
    (
        "GPL-2.0",
        "copyleft",
        14118,
        "gnugeneralpubliclicenseversion2j",
        "ubliclicenseinsteadofthislicense",
        "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
    ),
    (
        "GPL-2.0",
        "copyleft",
        11957,
        "gnugeneralpubliclicenseversion2j",
        "chdamagesendoftermsandconditions",
        "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017",
    ),
    (
        "GPL-3.0",
        "copyleft",
        27623,
        "gnugeneralpubliclicenseversion32",
        "pwwwgnuorglicenseswhynotlgplhtml",
        "1ac3e6b315304baa166e6824e0ce52eeca1749f36206b129394808ed079bacaf",
    ),
    (
        "GPL-3.0",
        "copyleft",
        25630,
        "gnugeneralpubliclicenseversion32",
        "rnforafeeendoftermsandconditions",
        "9d6a1d4f588891a69fb5d65055334267618d887183c71cdba493ed8abedab091",
    ),
    (
        "LGPL-2.0",
        "copyleft",
        19895,
        "gnulibrarygeneralpubliclicenseve",
        "esidentofvicethatsallthereistoit",
        "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
    ),
    (
        "LGPL-2.0",
        "copyleft",
        18379,
        "gnulibrarygeneralpubliclicenseve",
        "chdamagesendoftermsandconditions",
        "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
    ),
    (
        "LGPL-2.1",
        "copyleft",
        20780,
        "gnulessergeneralpubliclicensever",
        "esidentofvicethatsallthereistoit",
        "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
    ),
    (
        "LGPL-2.1",
        "copyleft",
        19266,
        "gnulessergeneralpubliclicensever",
        "chdamagesendoftermsandconditions",
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
    ),
    (
        "LGPL-3.0",
        "copyleft",
        5854,
        "gnulessergeneralpubliclicensever",
        "tochoosethatversionforthelibrary",
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    ),
    (
        "MPL-1.1",
        "copyleft",
        18643,
        "mozillapubliclicenseversion11def",
        "desourcecodeforyourmodifications",
        "a5329a8933e8cfa9a06f582e9c67d8ffbe5aa40cf1e017733deb4319fcc50985",
    ),
    (
        "MPL-2.0",
        "copyleft",
        11899,
        "mozillapubliclicenseversion20def",
        "inedbythemozillapubliclicensev20",
        "eb037dccc3a6926edc07b041312a0dc41f4972c529eab2632a7eabf4d896f548",
    ),
)

# SPDX tag templates; %s is the license id.
SPDX_TAG_TEMPLATES = [
    f"SPDX-License-Identifier: %s{suffix}" for suffix in ("", "-only", "-or-later")
]

# A notice is one of these prefixes followed by a license name.
NOTICE_PREFIXES = [
    f"{subject} {verb} under {article}"
    for subject in (
        "",
        *(
            f"This {noun} is"
            for noun in ("work", "file", "project", "software", "content")
        ),
    )
    for verb in ("licensed", "released", "distributed", "available")
    for article in ("", "the", "the terms of the")
]

# Maps words and stems that are equivalent in license text to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "isation": "ization",
    "judgement": "judgment",
    "licenc": "licens",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "under a ": "under the ",
    "whilst": "while",
    "wilful": "willful",
}
