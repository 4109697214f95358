"""Notice templates and phrases used to detect common licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice. Templates in the same ``family`` are similar and mutually exclusive."""

    label: str
    family: str
    text: str


# Phrases that identify a license when their words appear consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# GNU and Creative Commons license names. The latter are ordered most restrictive first.
_GNU_LICENSES = {
    "agpl-3": ("GNU Affero General Public License", "3"),
    "lgpl-3": ("GNU Lesser General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "gpl-3": ("GNU General Public License", "3"),
    "gpl-2": ("GNU General Public License", "2"),
}
_CREATIVE_COMMONS_LICENSES = {
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by": "Attribution",
}

# Standard license notices and opening sentences. At the default containment threshold of 0.8, a
# notice of up to four words matches only if all its words are present.
TEMPLATES = (
    Template("mit", "mit", "under the MIT License"),
    Template(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    Template("apache-2", "apache", "Apache License, Version 2"),
    Template(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template("mpl-2", "mpl", "Mozilla Public License 2"),
    Template(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("all-rights-reserved", "proprietary", "All rights reserved"),
    *(
        Template(label, "gnu", f"{name}, version {version}")
        for label, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        Template(label, "cc", f"Creative Commons {name}")
        for label, name in _CREATIVE_COMMONS_LICENSES.items()
    ),
    *(
        Template(label, "cc", f"Licensed {label}")
        for label in _CREATIVE_COMMONS_LICENSES
    ),
    Template("cc0", "cc", "CC0 1.0 Universal"),
)
