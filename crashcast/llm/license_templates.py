"""Default notice templates for license scanning."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice. A match must contain the ``required`` words, which distinguish it from other licenses."""

    license: str
    text: str
    required: str = ""


# One-line notices and standard headers of common licenses, labeled with their SPDX identifiers.
TEMPLATES = (
    LicenseTemplate("MIT", "Released under the MIT License.", "MIT"),
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    LicenseTemplate(
        "Apache-2.0", "Licensed under the Apache License, Version 2.0.", "Apache 2"
    ),
    LicenseTemplate(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "Apache 2",
    ),
    LicenseTemplate(
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the "
        "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
        "other materials provided with the distribution.",
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the "
        "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
        "other materials provided with the distribution. Neither the name of the copyright holder nor the names of "
        "its contributors may be used to endorse or promote products derived from this software without specific "
        "prior written permission.",
        "endorse",
    ),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 2.",
        "GNU 2",
    ),
    LicenseTemplate(
        "GPL-3.0",
        "This work is licensed under the GNU General Public License, version 3.",
        "GNU 3",
    ),
    LicenseTemplate(
        "LGPL-3.0",
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "Lesser 3",
    ),
    LicenseTemplate(
        "AGPL-3.0",
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "Affero 3",
    ),
    *(
        LicenseTemplate(
            license,
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            f"{name} General Public License as published by the Free Software Foundation, either version {version} "
            "of the License, or (at your option) any later version.",
            f"{name} {version}",
        )
        for license, name, version in (
            ("GPL-2.0", "GNU", 2),
            ("GPL-3.0", "GNU", 3),
            ("LGPL-3.0", "GNU Lesser", 3),
            ("AGPL-3.0", "GNU Affero", 3),
        )
    ),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla",
    ),
    LicenseTemplate("CC-BY-4.0", "Licensed under CC BY 4.0.", "CC BY 4"),
    LicenseTemplate("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0.", "CC BY SA 4"),
    LicenseTemplate("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0.", "CC BY ND 4"),
    LicenseTemplate("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0.", "CC BY NC 4"),
    LicenseTemplate(
        "CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0.", "CC BY NC SA 4"
    ),
    LicenseTemplate(
        "CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0.", "CC BY NC ND 4"
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)
