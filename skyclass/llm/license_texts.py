"""Labeled phrases and standard notices used to identify common licenses."""

# An exact match on one of these phrases is enough to identify a license.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

# Creative Commons conditions beyond attribution, mapped from abbreviation to full names.
_CONDITIONS = {
    "SA": ("ShareAlike",),
    "ND": ("NoDerivatives", "NoDerivs"),
    "NC": ("NonCommercial",),
    "NC-SA": ("NonCommercial-ShareAlike",),
    "NC-ND": ("NonCommercial-NoDerivatives", "NonCommercial-NoDerivs"),
}

# Official license grants and notices, plus their commonly cited one-line forms.
NOTICES = (
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions",
    ),
    (
        "mit",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED '
        "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
        "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
        "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
        "DEALINGS IN THE SOFTWARE.",
    ),
    ("mit", "under the MIT License"),
    (
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    ("apache", "under the Apache License, Version 2.0"),
    (
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation",
    ),
    ("gpl", "the GNU General Public License"),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    ("mpl", "Mozilla Public License"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("cc0", "CC0 1.0 Universal"),
    *(
        ("cc-by", f"{name} {version}")
        for name in ("CC BY", "Creative Commons Attribution")
        for version in ("2.0", "2.5", "3.0", "4.0")
    ),
    *(
        (f"cc-by-{abbreviation.lower()}", text)
        for abbreviation, names in _CONDITIONS.items()
        for text in (
            f"CC BY-{abbreviation}",
            *(f"Creative Commons Attribution-{name}" for name in names),
        )
    ),
    ("all-rights-reserved", "All rights reserved"),
)
