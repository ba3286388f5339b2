"""Default templates for the license scan."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice of at most one paragraph. A phrase template matches wherever its words occur consecutively."""

    label: str
    text: str
    is_phrase: bool = False


PHRASES = (
    Template("cc-by", "CC BY", is_phrase=True),
    Template("gpl", "General Public License", is_phrase=True),
    Template("reserved", "All rights reserved", is_phrase=True),
)

# Names of common public licenses and excerpts from their standard notices. Variants that differ by only a word or two
# use only short templates, which must match in full.
_NOTICE_TEXTS = {
    "agpl": ["GNU Affero General Public License"],
    "apache-2.0": [
        "Apache License, Version 2.0",
        "License-Identifier: Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License.""",
    ],
    "bsd": [
        "under the BSD License",
        "SPDX-License-Identifier: BSD",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met""",
    ],
    "cc-by": ["Creative Commons Attribution", "creativecommons.org/licenses/by"],
    "cc-by-nc": [
        "CC BY-NC",
        "Creative Commons Attribution-NonCommercial",
        "creativecommons.org/licenses/by-nc",
    ],
    "cc-by-nd": [
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "creativecommons.org/licenses/by-nd",
    ],
    "cc-by-sa": [
        "CC BY-SA",
        "Creative Commons Attribution-ShareAlike",
        "creativecommons.org/licenses/by-sa",
    ],
    "cc0": ["CC0 1.0", "creativecommons.org/publicdomain/zero"],
    "epl": ["Eclipse Public License"],
    "gfdl": ["GNU Free Documentation License"],
    "gpl": [
        "under the GNU GPL",
        "SPDX-License-Identifier: GPL",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation""",
    ],
    "isc": [
        "under the ISC License",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ],
    "lgpl": ["GNU Lesser General Public License", "GNU Library General Public License"],
    "mit": [
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction""",
    ],
    "mpl": ["Mozilla Public License"],
    "proprietary": [
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        """No part of this publication may be reproduced, stored in a retrieval system, or transmitted in any form or
        by any means""",
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "zlib": [
        """Permission is granted to anyone to use this software for any purpose, including commercial applications, and
        to alter it and redistribute it freely"""
    ],
}
NOTICES = tuple(
    Template(label, text) for label, texts in _NOTICE_TEXTS.items() for text in texts
)
