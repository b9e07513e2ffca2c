"""Default license templates for the scanner, as ``(label, template)`` pairs.

Templates use SPDX markup. Text between ``<<beginOptional>>`` and ``<<endOptional>>`` may be omitted.
``<<var;...>>`` is a wildcard whose maximum word count is derived from its ``match=".{0,N}"``.
"""

from __future__ import annotations


def _optional(text: str) -> str:
    return f"<<beginOptional>> {text} <<endOptional>>"


def _replaceable(name: str, max_chars: int = 60) -> str:
    return f'<<var;name="{name}";match=".{{0,{max_chars}}}">>'


# Bare names of license families.
MENTIONS = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

_THE = _optional("the")
_HOLDER = _replaceable("holder")
_BULLET = _replaceable("bullet", 1)
_CREATIVE_COMMONS = (
    f"under {_optional('a')} {_THE} {_optional('Creative Commons')} CC BY"
)

# One-sentence license notices that identify a version or variant.
NOTICES = (
    ("mit-notice", f"under {_optional('the terms of')} {_THE} MIT License"),
    ("apache-2.0", f"under {_THE} Apache License, {_optional('Version')} 2.0"),
    (
        "mpl-2.0",
        f"subject to the terms of the Mozilla Public License, {_replaceable('version', 1)} 2.0",
    ),
    ("cc-by-4.0", f"{_CREATIVE_COMMONS} 4.0"),
    *(
        (f"cc-by-{terms}-4.0", f"{_CREATIVE_COMMONS}-{terms} 4.0")
        for terms in ("sa", "nd", "nc", "nc-sa", "nc-nd")
    ),
    *(
        (
            f"gpl-{version}.0",
            f"""under {_optional('the terms of')} the GNU General Public License
            {_optional('as published by the Free Software Foundation')} {_optional('either')}
            version {version}""",
        )
        for version in (2, 3)
    ),
    ("all-rights-reserved", "All rights reserved"),
)

_BSD_CLAUSES = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: {_BULLET} Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer. {_BULLET}
    Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
    the following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = f"""
    {_BULLET} Neither the name of {_HOLDER} nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = f"""
    This software is provided by {_HOLDER} "as is" and any express or implied warranties, including, but
    not limited to, the implied warranties of merchantability and fitness for a particular purpose are
    disclaimed. In no event shall {_HOLDER} be liable for any direct, indirect, incidental, special,
    exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or
    services; loss of use, data, or profits; or business interruption) however caused and on any theory of
    liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising
    in any way out of the use of this software, even if advised of the possibility of such damage."""

_MIT = f"""
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including
    without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
    copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to
    the following conditions: The above copyright notice and this permission notice
    {_optional('(including the next paragraph)')} shall be included in all copies or substantial portions
    of the Software. The Software is provided "as is", without warranty of any kind, express or implied,
    including but not limited to the warranties of merchantability, fitness for a particular purpose and
    noninfringement. In no event shall {_HOLDER} be liable for any claim, damages or other liability,
    whether in an action of contract, tort or otherwise, arising from, out of or in connection with the
    Software or the use or other dealings in the Software."""

_ISC = f"""
    Permission to use, copy, modify, and {_optional('/or')} distribute this software for any purpose with
    or without fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies. The software is provided "as is" and {_HOLDER} disclaims all warranties with
    regard to this software including all implied warranties of merchantability and fitness. In no event
    shall {_HOLDER} be liable for any special, direct, indirect, or consequential damages or any damages
    whatsoever resulting from loss of use, data or profits, whether in an action of contract, negligence or
    other tortious action, arising out of or in connection with the use or performance of this software."""

# Full texts of the short permissive licenses.
FULL_TEXTS = (
    ("mit-text", _MIT),
    ("isc", _ISC),
    ("bsd-2-clause", _BSD_CLAUSES + _BSD_DISCLAIMER),
    ("bsd-3-clause", _BSD_CLAUSES + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
)

TEMPLATES = MENTIONS + NOTICES + FULL_TEXTS
