"""Default templates for the licence scan."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """The standard text of a licence notice and the key phrases that must match word for word.

    A template without key phrases is a mention, whose entire text must match word for word.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


MENTIONS = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# Label, name and version of the GNU licences.
_GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "version 2"),
    ("gpl-3.0", "GNU General Public License", "version 3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "version 2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "version 3"),
    ("agpl-3.0", "GNU Affero General Public License", "version 3"),
)
# Short and long names of the Creative Commons conditions.
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

# One-line notices, and the opening words of the licences' standard headers.
NOTICES = (
    Template("mit", "Released under the MIT License", ("MIT License",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
        ("hereby granted, free of charge", "without restriction"),
    ),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    Template("cc0-1.0", "CC0 1.0 Universal", ("CC0 1.0",)),
    *(
        Template(label, f"licensed under the {name}, {version}", (name, version))
        for label, name, version in _GNU_LICENSES
    ),
    *(
        Template(
            label,
            f"you can redistribute it and/or modify it under the terms of the {name} as published by the "
            f"Free Software Foundation, either {version} of the License",
            (name, version),
        )
        for label, name, version in _GNU_LICENSES
    ),
    *(
        Template(
            f"cc-{short_name.lower()}-4.0",
            f"Licensed under {name} 4.0",
            (f"{name} 4.0",),
        )
        for short_name, long_name in _CREATIVE_COMMONS_LICENSES
        for name in (f"CC {short_name}", f"Creative Commons {long_name}")
    ),
)
