"""Texts of common licences and of the notices that refer to them, by SPDX identifier.

Long licences are the files in ``licence_files``, named by identifier.
"""

import re
from importlib.resources import files

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
""" + _WARRANTY

_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""

_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

TEXTS = [
    ("MIT", "MIT License\n" + _MIT),
    ("MIT", _MIT),
    ("ISC", _ISC_GRANT + ", provided that the above copyright notice and this permission notice appear in all copies.\n" + _ISC_WARRANTY),
    ("0BSD", _ISC_GRANT + ".\n" + _ISC_WARRANTY),
    ("BSD-2-Clause", _BSD_GRANT + _BSD_WARRANTY),
    ("BSD-3-Clause", _BSD_GRANT + _BSD_NAMES + _BSD_WARRANTY),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
]

# Where the Free Software Foundation was when a copy of its licences was made.
_ADDRESSES = [
    "<https://fsf.org/>",
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA",
    "675 Mass Ave, Cambridge, MA 02139, USA",
]
# The title of instructions that many copies leave out.
_APPENDIX = r"(?im)^.*how to apply (?:these terms|the apache license).*$"
_BY_POST = r"write\s+to\s+the\s+Free\s+Software\s+Foundation,\s+Inc\.,\s+51\s+Franklin[^.]*USA"

# Titles over the short licences; many copies have none.
_TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "MIT License (Expat)", "The MIT License (Expat)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD", "BSD 0-Clause License"],
    "BSD-2-Clause": ["BSD License", "The BSD License", "BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD License", "The BSD License", "BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License"],
}


def titled_texts() -> list[tuple[str, str]]:
    """The short licences under each usual title, with numbered and plain clauses and each word for the holder."""
    found = []
    for licence, text in TEXTS:
        if len(text) < 500:
            continue
        for clauses in (text, re.sub(r"(?m)^[1-3]\. ", "", text)):
            for holder in ("HOLDER OR", "OWNER OR", "HOLDERS OR"):
                worded = clauses.replace("COPYRIGHT HOLDER OR", f"COPYRIGHT {holder}")
                found += [(licence, f"{title}\n{worded}") for title in ("", *_TITLES[licence])]
    return list(dict.fromkeys(found))


def full_texts() -> list[tuple[str, str]]:
    """The long licences, with and without their appendix and with each address of their publisher."""
    found = []
    for file in sorted(files(__package__).joinpath("licence_files").iterdir(), key=lambda f: f.name):
        text = re.sub(" +", " ", file.read_text("utf-8"))
        shorter = re.split(_APPENDIX, text)[0]
        online = re.sub(_BY_POST, "see <https://www.gnu.org/licenses/>", text).replace("Ty Coon", "Moe Ghoul")
        for version in (text, shorter, shorter.replace("END OF TERMS AND CONDITIONS", ""), online, text.replace("GNU Lesser", "GNU Library")):
            moved = [version.replace(old, new) for old in _ADDRESSES[1:3] if old in version for new in _ADDRESSES]
            found += [(file.name.removesuffix(".txt"), x) for x in dict.fromkeys([version, *moved])]
    return found


def _gnu_notices() -> list[tuple[str, str]]:
    """What the notices of the GNU licences say about the version, with or without later ones."""
    found = []
    for short, kind, versions in [("GPL", "", "123"), ("LGPL", "Library ", "2"), ("LGPL", "Lesser ", ("2.1", "3")), ("AGPL", "Affero ", "3")]:
        name = f"GNU {kind}General Public License"
        for version in versions:
            licence = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            found += [
                (licence, f"{name} as published by the Free Software Foundation; either version {version} of the License"),
                (licence, f"{name} as published by the Free Software Foundation; version {version} of the License"),
                (licence, f"{name} as published by the Free Software Foundation, version {version}."),
                (licence, f"{name} version {version} as published by the Free Software Foundation"),
                (licence, f"{name}, version {version}, as published by the Free Software Foundation"),
            ]
    return found


# Parts of the usual notices in source files, which say which licence holds wherever they stand.
HEADERS = [
    ("Apache-2.0", 'under the Apache License, Version 2.0 (the "License")'),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "subject to the Mozilla Public License Version 1.1"),
    *_gnu_notices(),
    *(
        (f"CC-{short}-4.0", f"licensed under {article} Creative Commons {name} 4.0 International License")
        for short, name in [
            ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
            ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        ]
        for article in ("a", "the")
    ),
]
