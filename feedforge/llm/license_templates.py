"""Templates for common licenses and license notices, as (label, template) pairs in SPDX markup."""

# Short phrases that mention a license by name.
MENTION_TEMPLATES = (
    ("mit", "under the MIT License"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _replaceable(name: str, match: str = ".+") -> str:
    return f'<<var;name="{name}";match="{match}">>'


_GRANT_VERB = _replaceable("verb", "licensed|released|distributed|available|published")
_LICENSE = _replaceable("license", "license|licence")
_SOFTWARE = _replaceable("software", "software|materials")
_HOLDER = _replaceable("holder")
_UNDER_TERMS = f"under the {_optional('terms of the')}"
_FSF_CLAUSE = _optional("as published by the Free Software Foundation, either")

_MIT = f"""
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and {_optional("or")} associated documentation files (the "{_SOFTWARE}"), to deal in the
    {_SOFTWARE} without restriction, including without limitation the rights to use, copy, modify,
    merge, publish, distribute, sublicense, and/or sell copies of the {_SOFTWARE}, and to permit
    persons to whom the {_SOFTWARE} {_replaceable("is", "is|are")} furnished to do so, subject to
    the following conditions: The above copyright notice and this permission notice
    {_optional("(including the next paragraph)")} shall be included in all copies or substantial
    portions of the {_SOFTWARE}.
"""
_ISC = f"""
    Permission to use, copy, modify, and {_optional("or")} distribute this software for any purpose
    with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies.
"""
_BSD_CLAUSES = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: {_optional("1.")} Redistributions of source
    code must retain the above copyright notice, this list of conditions and the following
    disclaimer. {_optional("2.")} Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution.
"""
_BSD_ENDORSEMENT = f"""
    {_optional("3.")} Neither the name of {_HOLDER} nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_BSD_DISCLAIMER = f'THIS SOFTWARE IS PROVIDED BY {_HOLDER} "AS IS"'
_APACHE = (
    f"{_GRANT_VERB} {_UNDER_TERMS} Apache {_LICENSE}, {_optional('Version')} 2.0"
    + _optional(
        '(the "License"); you may not use this file except in compliance with the License.'
    )
)

NOTICE_TEMPLATES = (
    ("mit", _MIT),
    ("mit", f"{_GRANT_VERB} {_UNDER_TERMS} MIT {_LICENSE}"),
    ("isc", _ISC),
    ("bsd-2-clause", f"{_BSD_CLAUSES} {_BSD_DISCLAIMER}"),
    ("bsd-3-clause", f"{_BSD_CLAUSES} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    ("apache-2", _APACHE),
    ("gpl-2", f"{_UNDER_TERMS} GNU General Public {_LICENSE} {_FSF_CLAUSE} version 2"),
    ("gpl-3", f"{_UNDER_TERMS} GNU General Public {_LICENSE} {_FSF_CLAUSE} version 3"),
    (
        "lgpl-3",
        f"{_UNDER_TERMS} GNU Lesser General Public {_LICENSE} {_FSF_CLAUSE} version 3",
    ),
    (
        "agpl-3",
        f"{_UNDER_TERMS} GNU Affero General Public {_LICENSE} {_FSF_CLAUSE} version 3",
    ),
    (
        "mpl-2",
        f"terms of the Mozilla Public {_LICENSE}, {_replaceable('version', 'v|version')} 2.0",
    ),
    (
        "cc-by",
        f"{_GRANT_VERB} under {_optional('a')} CC BY {_replaceable('version', '2|3|4')}.0",
    ),
    ("cc-by", f"Creative Commons Attribution {_replaceable('version', '2|3|4')}.0"),
    ("cc-by-sa", f"{_GRANT_VERB} under {_optional('a')} CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-nc", f"{_GRANT_VERB} under {_optional('a')} CC BY-NC {_optional('4.0')}"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc0", f"CC0 1.0 Universal {_optional('Public Domain Dedication')}"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("all-rights-reserved", "All rights reserved."),
)

TEMPLATES = (*MENTION_TEMPLATES, *NOTICE_TEMPLATES)
