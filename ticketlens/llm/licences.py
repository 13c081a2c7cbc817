"""Known licence statements: short notices, the opening words of full texts, and names.

``text`` is what the notice says, ``required`` are phrases without which it is another licence.
"""

from typing import NamedTuple


class Notice(NamedTuple):
    label: str
    text: str
    required: tuple[str, ...]


NOTICES = (
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license", "2 0")),
    Notice(
        "apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ("apache org licenses license 2 0",),
    ),
    Notice("mit", "Released under the MIT License", ("mit license",)),
    Notice("mit", "The MIT License", ("mit license",)),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ("permission is hereby granted free of charge", "without restriction"),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        ("with or without fee is hereby granted",),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        ("redistribution and use in source and binary forms",),
    ),
    Notice("bsd", "Licensed under the BSD License", ("bsd license",)),
    Notice("gpl-2.0", "licensed under the GNU General Public License, version 2", ("gnu general public license", "version 2")),
    Notice("gpl-3.0", "licensed under the GNU General Public License, version 3", ("gnu general public license", "version 3")),
    Notice(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        ("gnu general public license",),
    ),
    Notice("lgpl", "licensed under the GNU Lesser General Public License", ("lesser general public license",)),
    Notice("agpl", "licensed under the GNU Affero General Public License", ("affero general public license",)),
    Notice(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at",
        ("mozilla public license",),
    ),
    Notice("cc-by-4.0", "Licensed under CC BY 4.0", ("cc by 4 0",)),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0", ("cc by sa",)),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc",)),
    Notice("cc-by-nd", "Licensed under CC BY-ND 4.0", ("cc by nd",)),
    Notice("cc-by", "licensed under a Creative Commons Attribution 4.0 International License", ("creative commons attribution",)),
    Notice("cc0", "dedicated to the public domain under CC0 1.0 Universal", ("cc0",)),
    Notice("unlicense", "This is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
)

# Phrases that name a licence by themselves, wherever they stand.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))
