"""Licence texts in other dress. The copyright lines are made up for the test."""

from __future__ import annotations

from creatorlens.llm.license_scan import notices, scan_licenses
from creatorlens.llm.license_texts import FOLDER
from creatorlens.llm.queries import ISC, LICENSE_NOTICES, MIT, document_licenses


def test_scan(spark):
    known = spark.createDataFrame([("MIT", MIT), ("ISC", ISC), ("A", "The licence, the centre."), ("B", "the license: the CENTER"), ("none", "...")], "name string, text string")
    cases = [
        (MIT, "MIT"), (MIT.upper().replace(" ", "\n"), "MIT"), ("Copyright (c) 2020 Some One\nAll rights reserved.\n\n" + MIT.replace('"', "“").replace("sublicense", "sublicence"), "MIT"),
        ("© 1999 Else\n" + ISC, "ISC"), (MIT + " and more", None), (MIT[:-200], None), ("the licence -- the center!", "A"), (None, None), ("", None), ("?!", None), ("licence licence", None),
    ]
    docs = spark.createDataFrame([(i, t, "old") for i, (t, _) in enumerate(cases)] + [(0, MIT, "old")], "doc_id long, text string, license string")
    rows = scan_licenses(docs, known).collect()
    assert len(rows) == len(cases) + 1 and all(r.license == cases[r.doc_id][1] for r in rows)
    assert scan_licenses(docs, known.limit(0)).where("license is not null").count() == 0


def test_notices(spark):
    docs = spark.createDataFrame([(1, "Text.\nRELEASED under the MIT licence\r\nmore"), (1, "Licensed under CC BY-NC 4.0."), (2, "Not released under the MIT License."), (3, None)], "doc_id long, text string")
    found = notices(docs, spark.createDataFrame(LICENSE_NOTICES, "name string, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, "CC-BY-NC-4.0"), (1, "MIT")]


def test_whole_standard_licenses(spark, scratch_dir):
    texts = {path.stem: path.read_text("utf-8") for path in FOLDER.glob("*.txt")}
    bsd = texts["BSD-3-Clause"].replace("University nor", "copyright holder nor").replace("THE REGENTS AND", "THE COPYRIGHT HOLDERS AND").replace("THE REGENTS OR", "THE COPYRIGHT HOLDER OR")
    cases = [(name, text) for name, text in texts.items()] + [
        ("MIT", "The MIT License\n\nCopyright (c) 2020 Some One\n\n" + MIT), ("Apache-2.0", texts["Apache-2.0"].split("   APPENDIX")[0]),
        ("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2020, Some One\n" + bsd.split("\n", 1)[1]),
        ("BSD-2-Clause", "Copyright (c) 2020, Some One\n" + bsd[bsd.index("Redistribution") : bsd.index("3. Neither")] + bsd[bsd.index("THIS SOFTWARE IS") :]),
        (None, texts["GPL-2.0"][:9000]), (None, "This work is licensed under the GNU General Public License, version 2."),
    ]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    rows = {r.doc_id: r for r in document_licenses(spark, scratch_dir).collect()}
    assert rows[len(cases) - 1].notices == ["GPL-2.0"]
    assert [rows[i].license for i in range(len(cases) - 1)] == [name for name, _ in cases[:-1]]
