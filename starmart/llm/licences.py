"""Licences of files, from what they say themselves or what their folder says.

Whole licence files, and the header, paragraphs and lines of any file that speak of a licence,
are compared with the full text, usual headers, SPDX lines and short notices of each licence,
by the cosine of their word weights (TF-IDF). A file without a notice of its own has the
licence of the nearest folder above it that holds a licence file.

Files are compared where they are, and folders are resolved before files, so a folder that a
third of all files share is a single row.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored

TEXTS = Path(__file__).parent / "licence_texts"  # one file a licence; those of AGPL-3.0 and CC-BY are close to the wording, to compare with only

# Names in short notices, by SPDX identifier. GNU licences named without a version allow all of them.
NAMES = {
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License"],
    "AGPL-3.0": ["GNU Affero General Public License", "GNU Affero General Public License, version 3", "GNU AGPL v3", "GNU AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License", "Apache-2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "BSD License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License", "CC BY 4.0", "Creative Commons Attribution 4.0 International License, CC BY 4.0"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0"],
    "CC-BY-NC-ND-4.0": ["Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License", "CC BY-NC-ND 4.0"],
    "CC-BY-NC-SA-4.0": ["Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "CC BY-NC-SA 4.0"],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International License", "CC BY-ND 4.0"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0"],
    "CC0-1.0": ["CC0 1.0 Universal License", "Creative Commons Zero v1.0 Universal"],
    "GFDL-1.2": ["GNU Free Documentation License, version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License", "GNU Free Documentation License, version 1.3"],
    "GPL-1.0": ["GNU General Public License", "GNU GPL"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2", "GNU GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GNU GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-2.0": ["GNU Library General Public License", "GNU Library General Public License, version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License", "GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1", "GNU LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "GNU LGPL v3", "GNU LGPLv3"],
    "MIT": ["MIT License"],
    "MIT-0": ["MIT No Attribution License", "MIT-0 License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License", "MPL 2.0"],
    "Unlicense": ["The Unlicense"],
}
PHRASES = (
    "{}", "Licensed under {}.", "Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}.",
    "This project is licensed under the terms of the {}.",
)
# The usual comments at the top of source files.
GNU_TERMS = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
GNU_REST = (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for more details. You should have "
    "received a copy of the {0} along with this program. If not, "
)
GNU_ENDS = (
    "see <https://www.gnu.org/licenses/>.",
    "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
)
GNU = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"), "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"), "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"), "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}
HEADERS = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file "
        "distributed with this work for additional information regarding copyright ownership. The ASF licenses this file to You "
        "under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms are permitted under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "CC0-1.0": ["Dedicated to the public domain under the CC0 1.0 Universal licence."],
    "MIT": ["Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "This work is subject to the terms of the Mozilla Public License, version 2.0.",
    ],
}
SPEAKS_OF_LICENCE = r"(?i)licen[cs]|public domain|redistribution|permission to use"
# LICENSE, COPYING.txt, LICENSE-MIT, LICENSE.Apache-2.0, MIT-LICENSE.txt and the files of a folder LICENSES.
LICENCE_FILE = r"(?i)(^|/)(([a-z0-9]+[-_.])*(licen[cs]es?|copying|unlicense)([-_.][a-z0-9]+)*|licenses/[^/]+)$"
PROGRAM_FILE = r"(?i)\.(c|cc|cpp|cs|css|go|h|hpp|java|js|json|kt|php|pl|py|rb|rs|scala|sh|sql|swift|ts|xml|ya?ml)$"
WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
COMMENT = re.compile(r"#|//|--|;|%|\*|dnl\b|rem\b", re.IGNORECASE)
BLOCK_COMMENTS = {"/*": "*/", "<!--": "-->", '"""': '"""', "'''": "'''", "(*": "*)", "{-": "-}"}
LEAST_COSINE = 0.7


def templates() -> dict[str, list[str]]:
    """Full text, file headers, SPDX lines and short notices of every licence."""
    found = {}
    for name, names in NAMES.items():
        texts = [(TEXTS / f"{name}.txt").read_text(encoding="utf-8"), *HEADERS.get(name, [])]
        texts += [phrase.format(n) for n in names for phrase in PHRASES]
        texts += [f"SPDX-License-Identifier: {name}{x}" for x in (("", "+", "-only", "-or-later") if name in GNU else ("",))]
        if name in GNU:
            terms = GNU_TERMS.format(*GNU[name])
            texts += [terms, *(terms + GNU_REST.format(GNU[name][0]) + end for end in GNU_ENDS)]
        found[name] = texts
    return found


def _words(text: str) -> Counter[str]:
    return Counter(re.findall(WORD, text.lower().replace("licence", "license")))


class Matcher:
    """Finds the licence whose templates are closest to a text."""

    def __init__(self, notices: dict[str, list[str]]):
        counts = [(name, _words(text)) for name, texts in sorted(notices.items()) for text in texts]
        self.names = [name for name, _ in counts]
        seen = Counter(word for _, word in {(name, word) for name, words in counts for word in words})
        self.rarity = {word: math.log((1 + len(notices)) / (1 + n)) + 1 for word, n in seen.items()}
        # A word that no template has is as rare as one that a single licence has.
        self.unknown = math.log((1 + len(notices)) / 2) + 1
        self.place = {word: i for i, word in enumerate(self.rarity)}
        self.weights = np.zeros((len(self.place), len(counts)))
        for k, (_, words) in enumerate(counts):
            for word, n in words.items():
                self.weights[self.place[word], k] = n * self.rarity[word]
        self.weights /= np.maximum(np.sqrt((self.weights**2).sum(axis=0)), 1e-9)

    def closest(self, text: str) -> tuple[float, str] | None:
        """(-cosine, licence), or None if no template is close enough."""
        own = {word: n * self.rarity.get(word, self.unknown) for word, n in _words(text).items()}
        known = [word for word in own if word in self.place]
        if not known:
            return None
        dots = np.array([own[word] for word in known]) @ self.weights[[self.place[word] for word in known]]
        cosines = np.round(dots / math.sqrt(sum(x * x for x in own.values())), 9)
        best = int(cosines.argmax())
        return (-float(cosines[best]), self.names[best]) if cosines[best] >= LEAST_COSINE else None


def header(lines: list[str]) -> list[str]:
    """The comments before the first other line."""
    end = None
    for n, line in enumerate(map(str.strip, lines)):
        if end:
            end = None if end in line else end
            continue
        start = next((s for s in BLOCK_COMMENTS if line.startswith(s)), None)
        if start:
            end = None if BLOCK_COMMENTS[start] in line[len(start) :] else BLOCK_COMMENTS[start]
        elif line and not COMMENT.match(line):
            return lines[:n]
    return lines


def statements(text: str, is_licence: bool) -> list[set[str]]:
    """What may state a licence, larger parts first: the whole licence file, the header,
    paragraphs and lines."""
    lines = text.splitlines()
    paragraphs = ["\n".join(own) for worded, own in groupby(lines, lambda x: any(map(str.isalnum, x))) if worded]
    parts = [{text} if is_licence else set(), {"\n".join(header(lines))}, set(paragraphs), set(lines)]
    return [parts[0], *({x for x in part if re.search(SPEAKS_OF_LICENCE, x)} for part in parts[1:])]


def _stated(notices: dict[str, list[str]]):
    matcher = Matcher(notices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        closest = lru_cache(maxsize=10_000)(matcher.closest)
        for batch in batches:
            rows = []
            for path, text, is_licence in zip(*(c.to_pylist() for c in batch.columns)):
                for size, part in enumerate(statements(text, is_licence)):
                    if found := min(filter(None, map(closest, part)), default=None):
                        rows.append((path, is_licence, {"part": size, "far": found[0], "licence": found[1]}))
                        break
            own = pa.struct([("part", pa.int32()), ("far", pa.float64()), ("licence", pa.string())])
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.bool_(), own))], ["path", "is_licence", "own"]
            )

    return run


def file_licences(files: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """path, licence, cosine, stated_in and inherited of every row of ``files`` (path, text).

    stated_in is the file itself or the folder whose licence file applies; all three are null
    where nothing states a licence. A whole licence file counts before its header, then
    paragraphs, then single lines; of several alike the closest counts, then the first by name. Null texts state nothing; a null path has no folder. Repeated paths share
    the closest notice found under them; other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    is_licence = F.coalesce(F.col("path").rlike(LICENCE_FILE) & ~F.col("path").rlike(PROGRAM_FILE), F.lit(False))
    speaking = files.where(text.rlike(SPEAKS_OF_LICENCE) | is_licence).select("path", text.alias("text"), is_licence.alias("is_licence"))
    said = speaking.mapInArrow(_stated(notices or templates()), "path string, is_licence boolean, own struct<part: int, far: double, licence: string>")
    own = stored(said.groupBy("path", "is_licence").agg(F.min("own").alias("own")), "own-licences")

    folder = lambda path: F.regexp_replace(path, r"/?[^/]*$", "")
    home = F.regexp_replace(folder("path"), r"(?i)(^|/)licenses$", "")  # such a folder speaks for the one that holds it
    stated = own.where("is_licence").groupBy(home.alias("above")).agg(F.min("own").alias("given"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    folders = files.select(folder("path").alias("folder")).where("folder is not null").distinct()
    nearest = folders.withColumn("above", F.explode(F.array_distinct(above))).join(stated, "above").groupBy("folder").agg(
        F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("near")
    )
    paths = files.select("path", folder("path").alias("folder"))
    chosen = F.coalesce("own", "near.given")
    return paths.join(own.drop("is_licence"), "path", "left").join(nearest, "folder", "left").select(
        "path", chosen["licence"].alias("licence"), (-chosen["far"]).alias("cosine"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("near.above")).alias("stated_in"),
        (F.col("own").isNull() & F.col("near").isNotNull()).alias("inherited"),
    )
