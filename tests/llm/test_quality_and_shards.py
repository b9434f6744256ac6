"""Quality measures, shards and licence lookup against plain Python."""

from __future__ import annotations

import re
import zlib
from collections import Counter

from martlet.llm.licence_texts import TEXTS, full_texts
from martlet.llm.licences import find_licences
from martlet.llm.quality import RULES, check_quality
from martlet.llm.sharding import assign_shards
from tests.llm.conftest import prose, table


def _measures(text):
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {k + i for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for i in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_quality_measures_and_verdict(spark, odd_rows):
    good = " ".join(f"word{i} of{i}" for i in range(40))
    rows = [(10, good), (11, good.upper()), (12, good.replace(" ", " | ")), (13, "é ß a a a a\na\na\n"), (14, "a b c " * 30), *odd_rows]
    found = check_quality(table(spark, rows)).collect()
    kept = {r["doc_id"] for r in found if r["kept"]}
    assert 10 in kept and not kept & {1, 2, 3, 4, 11, 12, 13, 14}
    got = sorted((str(r["doc_id"]), *tuple(r)[1:6]) for r in found)
    assert got == sorted((str(i), *_measures(t or "")) for i, t in rows)
    reordered = {r["doc_id"] for r in check_quality(table(spark, rows), RULES[::-1]).collect() if r["kept"]}
    assert reordered == kept


def test_shards_are_contiguous_and_balanced(spark, odd_rows):
    rows = [*odd_rows, *((i, prose(i, i % 50)) for i in range(10, 400)), *[(77, "copy")] * 100]
    found = sorted(assign_shards(table(spark, rows), 4).collect(), key=lambda r: (r["shard"], r["slot"]))
    assert len(found) == len(rows)
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in found]
    assert ids == sorted(ids)
    total, largest = sum(r["size"] for r in found), max(r["size"] for r in found)
    for shard in range(4):
        mine = [r for r in found if r["shard"] == shard]
        assert [r["slot"] for r in mine] == list(range(len(mine)))
        assert abs(sum(r["size"] for r in mine) - total / 4) <= largest
    checks = Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found)
    assert checks == Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    assert assign_shards(table(spark, [])).count() == 0


def test_licences_by_entire_text_and_by_line(spark, odd_rows):
    mit = "MIT Licence\n\nCopyright (c) 2021 Made Up\n\n" + TEXTS[1][1].lower().replace(",", " ")
    rows = [(10, mit), (11, "some code\nreleased under the MIT licence\nmore"), (12, mit + " extra"), *odd_rows]
    found = find_licences(table(spark, rows)).collect()
    assert len(found) == len(rows)
    by_id = {r["doc_id"]: (r["licence"], r["notices"]) for r in found}
    assert (by_id[10][0], by_id[11], by_id[12]) == ("MIT", (None, ["MIT"]), (None, []))
    assert all(by_id[i] == (None, []) for i, _ in odd_rows)


def test_long_licences_and_notices_over_several_lines(spark):
    apache, gpl = dict(reversed(full_texts()))["Apache-2.0"], dict(reversed(full_texts()))["GPL-2.0"]
    rows = [
        (1, apache), (2, apache.replace("[yyyy] [name of copyright owner]", "2021 Made Up")), (3, apache.split("APPENDIX")[0]),
        (4, gpl.replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA  02111-1307")),
        (5, 'code\n# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file\ncode'),
        (6, "/* under the terms of the GNU Lesser General\n * Public License as published by the Free Software\n"
            " * Foundation; either version 2.1 of the License, or */"),
        (7, "Copyright (c) 2021, Made Up\nAll rights reserved.\n\n" + dict(TEXTS)["BSD-3-Clause"]), (8, "a license of no known kind"),
        (9, "The MIT License (MIT)\n\nCopyright (c) 2021 Made Up\n\n" + TEXTS[1][1]),
        (10, "BSD 3-Clause License\n" + dict(TEXTS)["BSD-3-Clause"].replace("the copyright holder nor", "Made Up, Inc\nnor").replace("1. ", "* ")
            .replace("2. ", "* ").replace("3. ", "* ")),
    ]
    found = {r["doc_id"]: (r["licence"], r["notices"]) for r in find_licences(table(spark, rows)).collect()}
    assert [found[i][0] for i in range(1, 11)] == [
        *["Apache-2.0"] * 3, "GPL-2.0", None, None, "BSD-3-Clause", None, "MIT", "BSD-3-Clause",
    ]
    assert [found[i][1] for i in (5, 6, 8)] == [["Apache-2.0"], ["LGPL-2.1"], []]
    own = find_licences(table(spark, rows), spark.createDataFrame([("own", "code")], "licence string, text string"), [])
    assert {r["doc_id"]: r["notices"] for r in own.collect()}[5] == ["own"]


def test_licences_on_a_single_line(spark):
    mit, gpl = f"Copyright (c) 2021 Made Up {TEXTS[1][1]}", dict(reversed(full_texts()))["GPL-2.0"]
    apache = 'Copyright 2021 Made Up Licensed under the Apache License, Version 2.0 (the "License"); you may not'
    rows = [(1, mit), (2, f"MIT License {mit}"), (3, gpl), (4, apache), (5, "Copyright (c) 2021 Made Up and nothing else")]
    found = find_licences(table(spark, [(i, " ".join(text.split())) for i, text in rows])).collect()
    by_id = {r["doc_id"]: (r["licence"], r["notices"]) for r in found}
    assert [by_id[i][0] for i in range(1, 6)] == ["MIT", "MIT", "GPL-2.0", None, None]
    assert (by_id[4][1], by_id[5][1]) == (["Apache-2.0"], [])
