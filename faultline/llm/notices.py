"""Wordings by which files and pages name or grant their license.

What stands in square brackets tells a license from its relatives: it must be there without a gap.
"""

from __future__ import annotations

_GNU = (
    "This {what} is free software: you can redistribute it and/or modify it under the terms of the [GNU {name}] as published by "
    "the Free Software Foundation, either [version {version}] of the License, or (at your option) any later version. "
    "This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty "
    "of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."
)


def _gnu(name: str, short: str, version: str, opening: str, what: str = "program") -> tuple[str, ...]:
    return (
        _GNU.format(name=name, version=version, what=what),
        f"This work is licensed under the [GNU {name}, version {version}]",
        f"This work is licensed under the [GNU {name} v{version}]",
        f"Licensed under the [{short} version {version}]",
        f"Licensed under the [{short} v{version}]",
        f"Licensed under the [{short}v{version}]",
        f"[GNU {name} Version {version}], {opening} Free Software Foundation, Inc. Everyone is permitted to copy and distribute "
        "verbatim copies of this license document, but changing it is not allowed.",
    )


def _commons(name: str, short: str) -> tuple[str, ...]:
    return (
        f"This work is licensed under a Creative Commons [{name} 4.0] International License",
        f"Licensed under [CC {short} 4.0]",
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this "
        f'Creative Commons [{name} 4.0] International Public License ("Public License").',
    )


_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met"
)
_BSD_CLAUSES = (
    ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution. "
)
_BSD_THIRD = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to [endorse or promote products] "
    "derived from this software without specific prior written permission. "
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
    "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF "
    "USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT "
    "LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED "
    "OF THE POSSIBILITY OF SUCH DAMAGE."
)

#: Full texts of the short licenses; openings, standard headers and one-line notices of the long ones.
_WORDINGS: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": _gnu("Affero General Public License", "AGPL", "3", "19 November 2007 Copyright (C) 2007"),
    "Apache": ("Released under the [Apache] License",),
    "Apache-2.0": (
        "Licensed under the [Apache License, Version 2.0]",
        "[Apache License Version 2.0], January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND "
        "DISTRIBUTION",
        'Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
        'law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT '
        "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ),
    "BSD": (_BSD, "Released under the [BSD] License"),
    "BSD-2-Clause": (_BSD + _BSD_CLAUSES + _BSD_DISCLAIMER,),
    "BSD-3-Clause": (_BSD + _BSD_CLAUSES + _BSD_THIRD + _BSD_DISCLAIMER,),
    "CC-BY-4.0": _commons("Attribution", "BY"),
    "CC-BY-NC-4.0": _commons("Attribution-NonCommercial", "BY-NC"),
    "CC-BY-NC-ND-4.0": _commons("Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"),
    "CC-BY-NC-SA-4.0": _commons("Attribution-NonCommercial-ShareAlike", "BY-NC-SA"),
    "CC-BY-ND-4.0": _commons("Attribution-NoDerivatives", "BY-ND"),
    "CC-BY-SA-4.0": _commons("Attribution-ShareAlike", "BY-SA"),
    "GPL": ("Released under the [GPL] license",),
    "GPL-2.0": _gnu("General Public License", "GPL", "2", "June 1991 Copyright (C) 1989, 1991"),
    "GPL-3.0": _gnu("General Public License", "GPL", "3", "29 June 2007 Copyright (C) 2007"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies. "
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL '
        "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
        "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN "
        "ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
        "THIS SOFTWARE.",
    ),
    "LGPL-2.1": _gnu("Lesser General Public License", "LGPL", "2.1", "February 1999 Copyright (C) 1991, 1999", "library"),
    "LGPL-3.0": _gnu("Lesser General Public License", "LGPL", "3", "29 June 2007 Copyright (C) 2007", "library"),
    "MIT": (
        "Released under the [MIT] License",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
        "this permission notice shall be included in all copies or substantial portions of the Software. "
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
        "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
        "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
        "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    "MIT-0": (),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]",
        '[Mozilla Public License Version 2.0] 1. Definitions 1.1. "Contributor" means each individual or legal entity that creates, '
        "contributes to the creation of, or owns Covered Software.",
    ),
}

#: All wordings of each license, its one-line identifier in source files among them.
NOTICES = {name: (*texts, f"[SPDX-License-Identifier: {name}]") for name, texts in _WORDINGS.items()}
