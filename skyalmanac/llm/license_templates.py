"""Text templates for common license notices, keyed by SPDX identifier.

Matching ignores case and punctuation. Words in braces distinguish similar licenses, so a match must contain them all.
"""

_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution.
"""

_BSD_ADVERTISING = """
    All {advertising} materials mentioning features or use of this software must display the following acknowledgement:
    This product includes software developed by
"""
_BSD_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to {endorse} or promote
    products derived from this software without specific prior written permission.
"""

_HEADERS = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.
    """,
    "Apache-2.0": """
        Licensed under the {Apache} License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at. Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License.
    """,
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": _BSD + _BSD_ENDORSEMENT,
    "BSD-4-Clause": _BSD + _BSD_ADVERTISING + _BSD_ENDORSEMENT,
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without {fee} is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.
    """,
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the {Mozilla} Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at
    """,
    "Unlicense": """
        This is free and {unencumbered} software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.
    """,
    "Zlib": """
        Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
        alter it and redistribute it freely, subject to the following restrictions: The origin of this software must not
        be {misrepresented}; you must not claim that you wrote the original software.
    """,
    "Artistic-1.0": """
        The intent of this document is to state the conditions under which a Package may be copied, such that the
        Copyright Holder maintains some semblance of {artistic} control over the development of the package
    """,
    "LicenseRef-All-Rights-Reserved": "{All rights reserved}",
}

# Full license texts do not always include the standard notice, so match their titles too.
_TITLES = {
    "Apache-2.0": "{Apache License} Version {2}.0, January 2004",
    "BSL-1.0": "{Boost Software License} - Version {1}.0",
    "CC0-1.0": "{CC0 1.0 Universal}",
    "EPL-1.0": "{Eclipse Public License} - v {1.0}",
    "EPL-2.0": "{Eclipse Public License} - v {2.0}",
    "GFDL-1.2": "{GNU Free Documentation License} Version {1.2}",
    "GFDL-1.3": "{GNU Free Documentation License} Version {1.3}",
    "GPL-1.0": "{GNU General Public License} Version {1}, February {1989}",
    "GPL-2.0": "{GNU General Public License} Version {2}, June {1991}",
    "GPL-3.0": "{GNU General Public License} Version {3}, 29 June {2007}",
    "LGPL-2.0": "{GNU Library General Public License} Version {2}, June {1991}",
    "LGPL-2.1": "{GNU Lesser General Public License} Version {2.1}, February {1999}",
    "LGPL-3.0": "{GNU Lesser General Public License} Version {3}, 29 June {2007}",
    "AGPL-3.0": "{GNU Affero General Public License} Version {3}, 19 November {2007}",
    "MPL-1.1": "{Mozilla Public License} Version {1.1}",
    "MPL-2.0": "{Mozilla Public License} Version {2.0}",
    "PSF-2.0": "{Python Software Foundation License} Version {2}",
}

_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published
    by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""
_GNU_LICENSES = [
    ("GPL-1.0", "{GNU} General Public License", "{1}"),
    ("GPL-2.0", "{GNU} General Public License", "{2}"),
    ("GPL-3.0", "{GNU} General Public License", "{3}"),
    ("LGPL-2.0", "{GNU Library} General Public License", "{2}"),
    ("LGPL-2.0", "{GNU Lesser} General Public License", "{2}"),
    ("LGPL-2.1", "{GNU Lesser} General Public License", "{2.1}"),
    ("LGPL-3.0", "{GNU Lesser} General Public License", "{3}"),
    ("AGPL-3.0", "{GNU Affero} General Public License", "{3}"),
]
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_EDITIONS = {3: "Unported", 4: "International"}

_NOTICES = (
    *_HEADERS.items(),
    ("MIT", "Released under the {MIT License}"),
    ("MIT", "Licensed under the {MIT License}"),
    ("Apache-2.0", "Licensed under the {Apache} License, Version {2}.0"),
    ("BSD-2-Clause", "Licensed under the {BSD 2}-Clause License"),
    ("BSD-3-Clause", "Licensed under the {BSD 3}-Clause License"),
    ("CC0-1.0", "Dedicated to the public domain under {CC0} 1.0"),
    *_TITLES.items(),
    *(
        (key, _GNU_HEADER.format(name=name, version=version))
        for key, name, version in _GNU_LICENSES
    ),
    *(
        (key, f"This work is licensed under the {name}, version {version}")
        for key, name, version in _GNU_LICENSES
    ),
    *(
        (f"CC-{code}-{v}.0", f"Licensed under {{CC {code} {v}}}.0")
        for code in _CREATIVE_COMMONS
        for v in _EDITIONS
    ),
    *(
        (
            f"CC-{code}-{v}.0",
            f"This work is licensed under a {{Creative Commons {terms} {v}}}.0 {edition} License",
        )
        for code, terms in _CREATIVE_COMMONS.items()
        for v, edition in _EDITIONS.items()
    ),
)
_IDENTIFIERS = sorted({key for key, _ in _NOTICES if not key.startswith("LicenseRef")})

TEMPLATES = (
    *_NOTICES,
    *((key, f"{{SPDX-License-Identifier: {key}}}") for key in _IDENTIFIERS),
)
