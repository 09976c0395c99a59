"""Known licence texts and notices, by SPDX identifier."""

from __future__ import annotations

from importlib.resources import files
from itertools import product

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_PERMISSION = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted"""

ISC = f"""{_PERMISSION}, provided that the above
copyright notice and this permission notice appear in all copies.

{_ISC_DISCLAIMER}"""

ZERO_BSD = f"""{_PERMISSION}.

{_ISC_DISCLAIMER}"""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
"""

_BSD_CONDITIONS = [
    """Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.""",
    """Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution.""",
    """Neither the name of {name} nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior
written permission.""",
]

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE {provider} AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE {liable} OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON
ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Whom BSD texts name: who provides the software and who is not liable.
_BSD_PARTIES = [
    ("COPYRIGHT HOLDERS", "COPYRIGHT HOLDER"),
    ("COPYRIGHT HOLDERS", "COPYRIGHT HOLDERS"),
    ("COPYRIGHT HOLDERS", "COPYRIGHT OWNER"),
    ("REGENTS", "REGENTS"),
    ("AUTHOR", "AUTHOR"),
    ("AUTHORS", "AUTHORS"),
]
_BSD_NAMES = ["the copyright holder", "the copyright holders", "the University", "the author"]


def _bsd(conditions: int) -> list[str]:
    """The usual wordings of the BSD licence with so many conditions, numbered or not."""
    texts = []
    for (provider, liable), name, numbered in product(_BSD_PARTIES, _BSD_NAMES, (True, False)):
        items = [
            f"{number}. {item}" if numbered else f"* {item}"
            for number, item in enumerate(_BSD_CONDITIONS[:conditions], 1)
        ]
        text = "\n\n".join([_BSD_GRANT, *items, _BSD_DISCLAIMER])
        texts.append(text.format(name=name, provider=provider, liable=liable))
    return sorted(set(texts))


#: Licence texts without their title and copyright lines.
TEXTS = {
    "MIT": [MIT, MIT.replace("permission notice", "permission notice (including the next paragraph)")],
    "ISC": [ISC],
    "0BSD": [ZERO_BSD],
    "BSD-2-Clause": _bsd(2),
    "BSD-3-Clause": _bsd(3),
}

#: Titles that stand above these texts, each also with "The" before it.
TITLES = {
    "MIT": ["MIT License", "MIT License (MIT)", "MIT"],
    "ISC": ["ISC License", "ISC License (ISC)", "ISC"],
    "0BSD": ["Zero-Clause BSD", "Zero-Clause BSD License", "BSD Zero Clause License", "BSD Zero Clause License (0BSD)"],
    "BSD-2-Clause": [
        "BSD 2-Clause License",
        "2-Clause BSD License",
        'BSD 2-Clause "Simplified" License',
        "Simplified BSD License",
        "BSD License",
    ],
    "BSD-3-Clause": [
        "BSD 3-Clause License",
        "3-Clause BSD License",
        'BSD 3-Clause "New" or "Revised" License',
        "New BSD License",
        "Modified BSD License",
        "BSD License",
    ],
}

#: Licences whose whole text, title included, is a file in ``license_texts``.
FILES = [
    "Apache-2.0",
    "GPL-2.0-only",
    "GPL-3.0-only",
    "LGPL-3.0-only",
    "MPL-2.0",
    "CC0-1.0",
    "CC-BY-4.0",
    "CC-BY-SA-4.0",
]
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
_CC_RULE = "=" * 71
#: The publisher's address in copies of the GPL, now and before.
_FSF_ADDRESS = "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"
_FSF_OLD_ADDRESS = "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA"
#: The address under the title of the Apache License, which some copies give in full.
_APACHE_URL = "http://www.apache.org/licenses/\n"
_APACHE_FULL_URL = "http://www.apache.org/licenses/LICENSE-2.0\n"

#: How notices name a licence.
NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache-2.0"],
    "GPL-2.0-only": ["the GNU General Public License, version 2", "the GPL, version 2", "GPLv2"],
    "GPL-3.0-only": ["the GNU General Public License, version 3", "the GPL, version 3", "GPLv3"],
    "LGPL-3.0-only": ["the GNU Lesser General Public License, version 3", "LGPLv3"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"],
    "BSD-3-Clause": ["the 3-Clause BSD License", "the BSD 3-Clause License"],
    "BSD-2-Clause": ["the 2-Clause BSD License", "the BSD 2-Clause License"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "the Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
}

#: How a notice begins.
GRANTS = ["Licensed", "Released", "Distributed", "Available", "Published"]
SUBJECTS = ["This work is", "This software is", "This project is", "This text is"]


def stored_text(spdx: str) -> str:
    """The whole text of a licence in :data:`FILES`."""
    return (files("larder.llm") / "license_texts" / f"{spdx}.txt").read_text("utf-8").strip()


def _usual_copies(text: str) -> list[str]:
    """A stored text as people copy it: with or without its title and what isn't part of its terms."""
    copies = [text, text.replace(_FSF_ADDRESS, _FSF_OLD_ADDRESS), text.replace(_APACHE_URL, _APACHE_FULL_URL)]
    if _END_OF_TERMS in text:
        terms = [copy.partition(_END_OF_TERMS)[0] for copy in copies]
        copies += [*terms, *(f"{part}{_END_OF_TERMS}" for part in terms)]
    copies += [copy.partition("\n\n")[2] for copy in copies]
    # Creative Commons puts its terms between rules, with advice before and after.
    sections = text.split(_CC_RULE)
    return copies + sections[2:3]


def full_texts() -> list[tuple[str, str]]:
    """``(SPDX identifier, text)`` of every licence text in each of its usual forms."""
    found = [(spdx, copy) for spdx in FILES for copy in _usual_copies(stored_text(spdx))]
    for spdx, texts in TEXTS.items():
        titles = ["", *TITLES[spdx], *(f"The {title}" for title in TITLES[spdx])]
        found += [(spdx, f"{title}\n\n{text}") for title, text in product(titles, texts)]
    return found


def known_texts() -> list[tuple[str, str]]:
    """``(SPDX identifier, text)`` of every licence text and notice."""
    openings = GRANTS + [f"{subject} {grant.lower()}" for subject in SUBJECTS for grant in GRANTS]
    notices = [
        (spdx, f"{opening} under {name}")
        for spdx, names in NAMES.items()
        for name in names
        for opening in openings
    ]
    tags = [(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in NAMES]
    return [*full_texts(), *notices, *tags]
