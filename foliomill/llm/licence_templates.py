"""Default licence notice templates for the licence scan."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice and the key phrases from it that a match must contain word for word.

    If ``key_phrases`` is empty, the entire text must match word for word.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# The short phrases that documents most often use to declare their licence.
BASE_PHRASES = (
    Template("mit", "under the MIT License"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

# The standard notices and opening grants of widely used public licences.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("permission is hereby granted", "without restriction"),
    ),
    Template(
        "apache-2",
        "you may not use this file except in compliance with the License. You may obtain a copy "
        "of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ("apache.org/licenses/LICENSE-2.0",),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    *(
        template
        for version in (2, 3)
        for template in (
            Template(
                f"gpl-{version}",
                f"licensed under the GNU General Public License, version {version}",
                ("GNU General Public License", f"version {version}"),
            ),
            Template(
                f"gpl-{version}",
                "under the terms of the GNU General Public License as published by the Free "
                f"Software Foundation, either version {version} of the License",
                ("GNU General Public License", f"version {version}"),
            ),
        )
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-sa", "CC BY-SA"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    Template("all-rights-reserved", "All rights reserved"),
)
