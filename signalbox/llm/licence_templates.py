"""Common licence notices and references, as (label, template) pairs.

Square brackets mark the key phrases, all of which are required for a match. The other words only raise the
score. A template without brackets is treated as a single key phrase.
"""

# Minimal phrases that identify a licence unambiguously.
BASE_PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

_GNU_NOTICE = (
    "free software; you can redistribute it and/or modify it under the terms of the [GNU {name} Public License] "
    "as published by the [Free Software Foundation]; either [version {version}] of the License, or (at your option) "
    "any later version"
)
_GNU_LICENCES = (
    ("gpl-2", "General", "2"),
    ("gpl-3", "General", "3"),
    ("lgpl-2.1", "Lesser General", "2.1"),
    ("lgpl-3", "Lesser General", "3"),
    ("agpl-3", "Affero General", "3"),
)
_SPDX_IDENTIFIERS = (
    ("mit", "MIT"),
    ("apache-2", "Apache-2.0"),
    ("bsd", "BSD"),
    ("isc", "ISC"),
    ("mpl-2", "MPL-2.0"),
    ("gpl-2", "GPL-2.0"),
    ("gpl-3", "GPL-3.0"),
    ("lgpl-2.1", "LGPL-2.1"),
    ("lgpl-3", "LGPL-3.0"),
    ("agpl-3", "AGPL-3.0"),
    ("cc0", "CC0-1.0"),
)

# Opening lines of the licence texts and their recommended notices.
NOTICES = (
    (
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to [deal in the Software without restriction]',
    ),
    (
        "apache-2",
        'Licensed under the [Apache License], Version 2.0 (the "License"); you may not use this file [except in '
        "compliance with the License]",
    ),
    (
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] provided "
        "that the following conditions are met",
    ),
    (
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee is "
        "hereby granted]",
    ),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    (
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    ("cc0", "[CC0 1.0] Universal Public Domain Dedication"),
    (
        "cc-by",
        "This work is licensed under a [Creative Commons Attribution 4.0] International License",
    ),
    ("cc-by", "Licensed under [CC BY 4.0]"),
    (
        "cc-by-sa",
        "This work is licensed under a [Creative Commons Attribution-ShareAlike] 4.0 International License",
    ),
    ("cc-by-sa", "Licensed under [CC BY-SA] 4.0"),
    (
        "cc-by-nc",
        "This work is licensed under a [Creative Commons Attribution-NonCommercial] 4.0 International License",
    ),
    ("all-rights-reserved", "All rights reserved"),
    *(
        (label, _GNU_NOTICE.format(name=name, version=version))
        for label, name, version in _GNU_LICENCES
    ),
    *(
        (label, f"licensed under the [GNU {name} Public License], [version {version}]")
        for label, name, version in _GNU_LICENCES
    ),
    *(
        (label, f"SPDX-License-Identifier: {identifier}")
        for label, identifier in _SPDX_IDENTIFIERS
    ),
)

TEMPLATES = BASE_PHRASES + NOTICES
