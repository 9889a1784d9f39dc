"""Licence notice templates to compare predictions against, and hard negatives that resemble them."""

# Format strings for notices stating that a licence applies.
NOTICE_FORMATS = (
    "Licensed under the {}",
    "This work is licensed under a {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "Available under {}",
    "Use of this source code is governed by the {}",
)

# Licence names and SPDX identifiers by licence family.
LICENCE_NAMES = {
    "MIT": ("MIT License", "MIT licence", "MIT-style license", "Expat License"),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache 2.0 license",
        "Apache Software License",
    ),
    "BSD": (
        "BSD License",
        "BSD 3-Clause License",
        "2-clause BSD licence",
        "BSD-style license",
    ),
    "GPL": (
        "GNU General Public License, version 3",
        "GNU General Public License, version 2",
        "GNU GPL",
        "GPLv3",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
    ),
    "AGPL": ("GNU Affero General Public License, version 3", "GNU AGPL", "AGPLv3"),
    "MPL": ("Mozilla Public License, v. 2.0", "MPL 2.0"),
    "CC-BY": (
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
        "CC BY 3.0",
    ),
    "CC-BY-SA": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
    ),
    "CC-BY-ND": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
    ),
    "CC-BY-NC": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 3.0",
    ),
    "public-domain": ("CC0 1.0 Universal Public Domain Dedication", "CC0", "Unlicense"),
}
SPDX_IDENTIFIERS = {
    "MIT": ("MIT",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-3-Clause", "BSD-2-Clause"),
    "GPL": ("GPL-2.0-only", "GPL-3.0-or-later"),
    "LGPL": ("LGPL-2.1-only", "LGPL-3.0-or-later"),
    "AGPL": ("AGPL-3.0-only", "AGPL-3.0-or-later"),
    "MPL": ("MPL-2.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

# Excerpts from licence texts and standard headers, plus common "all rights reserved" statements.
LICENCE_PASSAGES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    **{
        family: (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{qualifier} General Public License as published by the Free Software Foundation",
        )
        for family, qualifier in (("GPL", ""), ("LGPL", "Lesser"), ("AGPL", "Affero"))
    },
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "Copyright (c) the publisher. All rights reserved",
        "No part of this publication may be reproduced without prior written permission",
        "Unauthorized copying of this file is strictly prohibited. Proprietary and confidential",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ),
}

# Common dual-licence expressions and their families.
DUAL_LICENCES = {
    "MIT OR Apache-2.0": ("MIT", "Apache"),
    "Apache-2.0 OR MIT": ("Apache", "MIT"),
    "GPL-2.0 OR BSD-3-Clause": ("GPL", "BSD"),
    "Unlicense OR MIT": ("public-domain", "MIT"),
}

# Keywords that identify each family in a notice. When keywords overlap, the longest match wins.
KEYWORDS = {
    "MIT": ("mit", "expat"),
    "Apache": ("apache",),
    "BSD": ("bsd",),
    "GPL": ("gnu general public", "gpl", "gplv2", "gplv3"),
    "LGPL": (
        "lesser general public",
        "library general public",
        "lgpl",
        "lgplv2",
        "lgplv3",
    ),
    "AGPL": ("affero", "agpl", "agplv3"),
    "MPL": ("mozilla public", "mpl"),
    "CC-BY": ("commons attribution", "cc by"),
    "CC-BY-SA": (
        "commons attribution sharealike",
        "commons attribution share alike",
        "cc by sa",
    ),
    "CC-BY-ND": (
        "commons attribution noderivatives",
        "commons attribution noderivs",
        "cc by nd",
    ),
    "CC-BY-NC": (
        "commons attribution noncommercial",
        "commons attribution non commercial",
        "cc by nc",
    ),
    "public-domain": ("cc0", "unlicense", "public domain"),
}
# Family for notices that grant no rights. These often appear alongside a notice that does grant a licence.
PROPRIETARY_FAMILY = "proprietary"

TEMPLATES = [
    *(
        (family, expression)
        for expression, families in DUAL_LICENCES.items()
        for family in families
    ),
    *(
        (family, fmt.format(name))
        for family, names in LICENCE_NAMES.items()
        for name in names
        for fmt in NOTICE_FORMATS
    ),
    *(
        (family, f"SPDX-License-Identifier: {name}")
        for family, names in SPDX_IDENTIFIERS.items()
        for name in names
    ),
    *(
        (family, passage)
        for family, passages in LICENCE_PASSAGES.items()
        for passage in passages
    ),
]

# Placeholder for out-of-vocabulary words.
OOV_TOKEN = "anyword"
# Licences outside the supported families. Their notices serve as examples of the unknown class.
OTHER_LICENCES = (
    *(
        "Zlib License",
        "Artistic License, Version 2.0",
        "Eclipse Public License 1.0",
        "Open Font Licence",
    ),
    *(
        "ISC License",
        "Boost Software License, Version 1.0",
        "European Union Public Licence v. 1.2",
    ),
    *(
        "Microsoft Public License",
        "Open Database License",
        "Academic Free License, version 3.0",
    ),
    *(
        "GNU All-Permissive License",
        "Server Side Public License, version 1",
        "Python Software Foundation License",
    ),
    *(
        "Open Government Licence v3.0",
        "Free Art License 1.3",
        "Common Development and Distribution License",
    ),
)
OOV_LICENCE_NAMES = tuple(
    name.format(OOV_TOKEN)
    for name in (
        "{} License",
        "{} Public License, v. 2.0",
        "GNU {0} {0} License",
        "{} License, Version 2.0",
        "{} 4.0",
    )
)
# Synthetic sentences that use licence vocabulary in other contexts.
HARD_NEGATIVES = (
    f"SPDX-License-Identifier: {OOV_TOKEN}",
    f"SPDX-License-Identifier: {OOV_TOKEN}-2.0",
    "She studied at MIT and was released from the team under protest",
    "The Apache moved camp under the terms of the treaty",
    "Install version 2.0 of the Apache web server on BSD or GNU systems",
    "You may not drive without a license, and the general public knows it",
    "The restaurant is licensed to sell wine, and all tables are reserved",
    "The court upheld the rights of all workers",
    "The House of Commons praised the creative work of the foundation",
    "The public can register a domain free of charge",
    "Er kam mit der Bahn und blieb mit uns",
    "Mozilla released version 3.0 of its browser",
    "Please cc me by Monday",
)
