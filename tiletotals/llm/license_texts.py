"""Default text templates for license detection."""

from typing import NamedTuple

NAME, MARK, NOTICE = "name", "mark", "notice"


class Template(NamedTuple):
    """A license text to search for and the label assigned when it matches.

    `NAME` and short `MARK` templates must match word for word. A `NOTICE` allows fuzzy matches.
    """

    label: str
    kind: str
    text: str


# Names, short identifiers and standard notices of common licenses.
TEMPLATES = (
    Template("mit", NAME, "MIT License"),
    Template("apache", NAME, "Apache License"),
    Template("gpl", NAME, "General Public License"),
    Template("mit", MARK, "SPDX-License-Identifier: MIT"),
    Template("apache", MARK, "SPDX-License-Identifier: Apache"),
    Template("gpl", MARK, "SPDX-License-Identifier: GPL"),
    Template("bsd", MARK, "SPDX-License-Identifier: BSD"),
    Template("bsd", MARK, "BSD License"),
    Template("mpl", MARK, "Mozilla Public License"),
    Template("cc-by", MARK, "CC BY 4.0"),
    Template("cc-by-sa", MARK, "CC BY-SA"),
    Template("cc-by-sa", MARK, "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nc", MARK, "CC BY-NC"),
    Template("cc-by-nc", MARK, "Creative Commons Attribution-NonCommercial"),
    Template("cc0", MARK, "CC0 1.0"),
    Template("all-rights-reserved", MARK, "All rights reserved"),
    Template(
        "mit",
        NOTICE,
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "apache",
        NOTICE,
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "gpl",
        NOTICE,
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation, either"
        " version 3 of the License, or (at your option) any later version.",
    ),
    Template(
        "bsd",
        NOTICE,
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met: Redistributions of source code"
        " must retain the above copyright notice, this list of conditions and the following"
        " disclaimer.",
    ),
    Template(
        "isc",
        NOTICE,
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    Template(
        "mpl",
        NOTICE,
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        NOTICE,
        "This is free and unencumbered software released into the public domain. Anyone is free to"
        " copy, modify, publish, use, compile, sell, or distribute this software, either in source"
        " code form or as a compiled binary, for any purpose, commercial or non-commercial, and by"
        " any means.",
    ),
)
