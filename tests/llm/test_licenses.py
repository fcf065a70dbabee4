import textwrap

import numpy as np

from rill.llm.licenses import NOTICES, NoticeIndex, find_licenses, scan_licenses, words


def test_index_finds_every_block_that_a_full_comparison_finds():
    rng = np.random.default_rng(6)
    vocabulary = sorted({w for _, t in NOTICES for w in words(t.encode())})
    index = NoticeIndex({w: int(n) for w, n in zip(vocabulary, rng.integers(0, 99, len(vocabulary)), strict=True)})
    for _ in range(400):
        _, notice = NOTICES[rng.integers(len(NOTICES))]
        own = [w for w in words(notice.encode()) if rng.random() < 0.85] + list(rng.choice(vocabulary, 3))
        wanted = {}
        for label, text in NOTICES:
            parts = set(words(text.encode()))
            share = len(parts & set(own)) / len(parts)
            if share >= 0.8:
                wanted[label] = max(share, wanted.get(label, 0))
        found = {}
        for label, share in index.matches(b" ".join(own)):
            found[label] = max(share, found.get(label, 0))
        assert found == wanted


def test_phrases_notices_and_odd_rows(make_docs, odd_docs):
    docs = make_docs([(1, "CC-BY-NC cc by nc.\nUnder the\nMIT license", "en", "a"), (2, "Some rights.\nAll rights reserved.", "en", "a"),
                      (3, "licensed under a version of the Apache license", "en", "a")])
    found = {r["doc_id"]: tuple(r)[1:] for r in scan_licenses(docs).collect()}
    assert found[1] == (10, 3, 0, 6, "cc-by-nc,mit", "cc-by-nc,mit", 1.0)
    assert found[2] == (5, 0, None, None, "", "all-rights-reserved", 1.0)
    assert found[3][1:5] == (0, None, None, "")
    assert scan_licenses(odd_docs).filter("labels = '' and score = 0").count() == 7
    assert scan_licenses(odd_docs.limit(0)).count() == 0


def test_wrapped_notices_are_found_at_every_width(make_docs):
    rows, wanted = [], {}
    for label, notice in NOTICES:
        for width in (20, 34, 47, 60, 72):
            for mark in ("", "# ", " * ", "// "):
                wanted[len(rows)] = label
                lines = ["Some Title", "", *textwrap.wrap(notice, width), "", "other words"]
                rows.append((len(rows), "\n".join(mark + line for line in lines), "en", "a"))
    found = {r["doc_id"]: r["labels"] for r in scan_licenses(make_docs(rows)).collect()}
    assert found == wanted


def test_labels_need_the_words_that_name_the_license(make_docs):
    texts = {
        "Released under the GPL License": "", "Licensed under CC BY 4.0": "", "Licensed under CC BY-NC 3.0": "cc-by-nc",
        "This work is licensed under the GNU General Public License, version 2": "",
        "This work is licensed under the GNU Lesser General Public License, version 3": "",
        "The work is licensed under the GNU General Public License, version 3": "gpl-3",
        "Licensed under the Apache License, Version 1.0": "", "Licensed under the Apache License 2.0": "apache-2",
        "Researchers at MIT released it under the new plan": "", "Published under the MIT License": "mit",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software": "",
        "All the rights were reserved": ""}
    found = {r["doc_id"]: r["labels"] for r in scan_licenses(make_docs([(i, t, "en", "a") for i, t in enumerate(texts)])).collect()}
    assert dict(zip(texts, (found[i] for i in range(len(texts))), strict=True)) == texts


def test_every_notice_is_returned_with_its_place(make_docs):
    text = "Ünï 你好. All rights reserved. Some words.\n\nPublished under the\nMIT License. Ü. All rights reserved"
    row = find_licenses(make_docs([(1, text, "en", "a")])).first()
    assert [(text[n["start"]:n["end"]].strip(), n["label"], n["containment"]) for n in row["notices"]] == [
        ("All rights reserved", "all-rights-reserved", 1.0), ("Published under the\nMIT License", "mit", 0.8),
        ("All rights reserved", "all-rights-reserved", 1.0)]
    assert [tuple(p) for p in row["phrases"]] == [(8, "mit")]
