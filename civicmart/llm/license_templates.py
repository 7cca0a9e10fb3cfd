"""Text templates and output labels for well-known licences."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence text to match. ``percent`` is the minimum word-level edit similarity."""

    label: str
    text: str
    percent: int = 100


# Short notices, which must match word for word.
BASE_NOTICES = (
    Template("mit", "under the MIT License"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)
MORE_NOTICES = (
    Template("gpl-2", "GNU General Public License, version 2"),
    Template("gpl-3", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-4", "CC BY 4.0"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template("all-rights-reserved", "All rights reserved"),
)
# Distinctive passages from the published licence texts and headers, which allow fuzzy matches.
PASSAGES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
        80,
    ),
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
        80,
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        80,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        80,
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
        80,
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at",
        80,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free "
        "to copy, modify, publish, use, compile, sell, or distribute this software",
        80,
    ),
)
TEMPLATES = (*BASE_NOTICES, *MORE_NOTICES, *PASSAGES)
