"""Wordings of the commonest licences: short statements, file headers, and licence texts or how they begin.

Punctuation, case and line breaks do not matter for the comparison.
"""

_WARRANTY = "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
_GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version. " + _WARRANTY + " See the GNU {name} for more details."
_GNU_TEXT = "GNU {name} Version {version}, {date} Copyright (C) {holder} Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."
_FSF = "Free Software Foundation, Inc."
_OLD_FSF = _FSF + ", 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"
_NEW_FSF = "2007 " + _FSF + " <https://fsf.org/>"
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_3 = _BSD_2 + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n"
_BSD_END = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."

NOTICES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0',
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    ),
    "MIT": (
        "Released under the MIT License",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software',
    ),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",),
    "BSD-2-Clause": (_BSD_2 + _BSD_END,),
    "BSD-3-Clause": (_BSD_3 + _BSD_END,),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2",
        _GNU.format(name="General Public License", version="2"),
        _GNU_TEXT.format(name="GENERAL PUBLIC LICENSE", version="2", date="June 1991", holder="1989, 1991 " + _OLD_FSF),
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3",
        _GNU.format(name="General Public License", version="3"),
        _GNU_TEXT.format(name="GENERAL PUBLIC LICENSE", version="3", date="29 June 2007", holder=_NEW_FSF),
    ),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1",
        _GNU.format(name="Lesser General Public License", version="2.1"),
        _GNU_TEXT.format(name="LESSER GENERAL PUBLIC LICENSE", version="2.1", date="February 1999", holder="1991, 1999 " + _OLD_FSF),
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3",
        _GNU.format(name="Lesser General Public License", version="3"),
        _GNU_TEXT.format(name="LESSER GENERAL PUBLIC LICENSE", version="3", date="29 June 2007", holder=_NEW_FSF),
    ),
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3",
        _GNU.format(name="Affero General Public License", version="3"),
        _GNU_TEXT.format(name="AFFERO GENERAL PUBLIC LICENSE", version="3", date="19 November 2007", holder=_NEW_FSF),
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        'Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software.',
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC0-1.0": ("Dedicated to the public domain under CC0 1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    "Proprietary": ("All rights reserved",),
}
#: Licences whose notices stand beside those of others, and count only without any other.
WEAK = frozenset({"Proprietary"})
