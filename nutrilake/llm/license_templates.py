"""Default license notice templates for the license scanner."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice template. The ``required`` keywords distinguish it from other licenses and must all match."""

    license: str
    text: str
    required: str = ""


# (SPDX identifier, license name used in one-line notices, required keywords)
_LICENSE_NAMES = (
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("CC-BY-4.0", "CC BY 4.0", "CC BY 4"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0", "CC BY NC 4"),
    ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0", "CC BY NC ND 4"),
    ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0", "CC BY NC SA 4"),
    ("CC-BY-ND-4.0", "CC BY-ND 4.0", "CC BY ND 4"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0", "CC BY SA 4"),
    ("CC0-1.0", "CC0 1.0", "CC0"),
    ("GPL-2.0", "the GNU General Public License, version 2", "General Public 2"),
    ("GPL-3.0", "the GNU General Public License, version 3", "General Public 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3", "Affero 3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1", "Lesser 2"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3", "Lesser 3"),
    ("MIT", "the MIT License", "MIT License"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0", "Mozilla 2"),
)
_NOTICE_PREFIXES = ("Licensed under", "Released under", "Distributed under")

# Opening text of the standard headers recommended by each license's publisher.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
    {kind} General Public License as published by the Free Software Foundation, either version {version} of the License,
    or (at your option) any later version."""
_HEADERS = (
    Template(
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
        "Apache 2",
    ),
    Template("GPL-2.0", _GNU_HEADER.format(kind="", version="2"), "General Public 2"),
    Template("GPL-3.0", _GNU_HEADER.format(kind="", version="3"), "General Public 3"),
    Template("AGPL-3.0", _GNU_HEADER.format(kind="Affero", version="3"), "Affero 3"),
    Template("LGPL-2.1", _GNU_HEADER.format(kind="Lesser", version="2.1"), "Lesser 2"),
    Template("LGPL-3.0", _GNU_HEADER.format(kind="Lesser", version="3"), "Lesser 3"),
    Template(
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction""",
    ),
    Template(
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at""",
        "Mozilla 2",
    ),
)

# Terms of short licenses that are included verbatim and do not state their own name. Disclaimers are omitted.
_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
    disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution."""
_TERMS = (
    Template("BSD-2-Clause", _BSD_TERMS, "retain reproduce"),
    Template(
        "BSD-3-Clause",
        f"""{_BSD_TERMS}
        3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission.""",
        "retain reproduce endorse",
    ),
    Template(
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        "fee appear",
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
)
# Machine-readable SPDX tag for each license. Every word in the tag must match.
_SPDX_TAGS = {
    spdx: f"SPDX-License-Identifier: {spdx}" for spdx, *_ in (*_LICENSE_NAMES, *_TERMS)
}

TEMPLATES = (
    *(
        Template(spdx, f"{prefix} {name}", required)
        for spdx, name, required in _LICENSE_NAMES
        for prefix in _NOTICE_PREFIXES
    ),
    *_HEADERS,
    *_TERMS,
    *(Template(spdx, tag, tag) for spdx, tag in _SPDX_TAGS.items()),
    Template("All-Rights-Reserved", "All rights reserved", "All rights reserved"),
)
