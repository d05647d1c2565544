"""Default templates and exact-match phrases for licence detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for a licence. Within a ``family``, the best match determines the label."""

    label: str
    family: str
    text: str


# Phrases that assign a label whenever their words appear consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# GNU licences as (label, name, version).
_GNU_LICENCES = (
    ("gpl-2", "General", "2"),
    ("gpl-3", "General", "3"),
    ("lgpl-2.1", "Lesser General", "2.1"),
    ("lgpl-3", "Lesser General", "3"),
    ("agpl-3", "Affero General", "3"),
)
_GNU_NOTICES = (
    "under the GNU {} Public License, version {}",
    "you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation, either version {} of the License",
)

# Creative Commons licences as (label, conditions).
_CREATIVE_COMMONS = (
    ("cc-by", "Attribution"),
    ("cc-by-sa", "Attribution-ShareAlike"),
    ("cc-by-nd", "Attribution-NoDerivatives"),
    ("cc-by-nc", "Attribution-NonCommercial"),
    ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)

# Standard notices and opening text of other common licences, as (label, text).
_NOTICES = (
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("apache-2", "www.apache.org/licenses/LICENSE-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("cc0", "CC0 1.0 Universal"),
    ("all-rights-reserved", "All rights reserved"),
)

TEMPLATES = (
    *(Template(label, label, text) for label, text in _NOTICES),
    *(
        Template(label, "gnu", notice.format(name, version))
        for label, name, version in _GNU_LICENCES
        for notice in _GNU_NOTICES
    ),
    *(
        Template(label, "creative-commons", text)
        for label, conditions in _CREATIVE_COMMONS
        for text in (f"{label} 4.0", f"Creative Commons {conditions} 4.0 International")
    ),
)
