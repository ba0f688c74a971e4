"""Licence places against a brute-force search of the words."""

import re

from quarry.llm.license_scan import BASE_NOTICES, MORE_NOTICES, scan_licenses

TEXTS = [
    "Released under the MIT License.", "mit, license mit-license MIT\nlicense", "permit license", "mitlicense", "",
    None, "GNU General Public License, Apache License, Version 2.0; the apache license", "general public licenses",
    "É MIT licensé mit license", "licensed under CC BY-NC 4.0", "general general public license",
    "words " * 30_000 + "MIT License", "GNU Lesser General Public License", "--", "license", "mit mit license license",
    "Copyright (c) 2026 A. Author\n\nPermission is hereby granted, free of charge, to any person obtaining a copy",
    "Permission to use, copy, modify, and/or distribute this software for any purpose", "(c) X. All rights reserved.",
    "granted free of charge", "MIT License " * 500 + "public license",
]


def places(text, notice):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    key = notice.key.split()
    return len(words), [i for i in range(len(words)) if words[i:i + len(key)] == key]


def test_places_and_labels(spark):
    docs = spark.createDataFrame([(i, t, "x", 1.5) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, labels string, score double")
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        base = {n.label: places(text, n)[1] for n in BASE_NOTICES}
        more = {n.label for n in MORE_NOTICES if places(text, n)[1]}
        starts = sorted(s for p in base.values() for s in p)
        row = got[i]
        assert (row.n_words, row.n_base) == (places(text, BASE_NOTICES[0])[0], len(starts))
        assert (row.first_word, row.last_word) == ((starts[0], starts[-1]) if starts else (None, None))
        assert row.base_labels == ",".join(sorted(k for k, p in base.items() if p))
        assert row.labels == ",".join(sorted(more | {k for k, p in base.items() if p}))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
    assert got[0].score > got[1].score
    assert (got[len(TEXTS) - 5].labels, got[len(TEXTS) - 5].base_labels) == ("mit", "")


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
