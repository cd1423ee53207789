import re

from catalog_engine.llm.licenses import PHRASES, license_hits, license_labels
from tests.llm.rows import ODD_TEXTS, clashing, documents


def test_phrase_places_match_a_plain_search(spark):
    texts = [*ODD_TEXTS, "Under the MIT License. (under the mit-license) MIT license", "Apache License, Version 2.0 CC BY-NC 4.0 cc by nc by nc",
             "under the mit", "license version 2", "mit license", "x Apache  License\nVersion 2", "under the mit licenseé"]
    got = {r["doc_id"]: r for r in license_labels(license_hits(clashing(documents(spark, list(enumerate(texts)))))).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        places = [(k, p.label) for p in PHRASES for k in range(len(words)) if words[k:k + len(p.words)] == p.words]
        r = got[i]
        assert (r["n_words"], r["n_base"], r["base_labels"]) == (len(words), len(places), ",".join(sorted({p for _, p in places})))
        assert (r["first_word"], r["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert set(r["base_labels"].split(",")) <= {*r["labels"].split(","), ""} and 0 <= r["score"] <= 1


def test_notices_are_found_with_changed_words_but_not_without_their_key_phrase(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of THIS software and linked documentation files"
    df = documents(spark, [(1, "x " + notice), (2, notice.replace("hereby", "now")), (3, "GNU General Public License, version 3.")])
    got = {r["doc_id"]: r for r in license_labels(license_hits(df)).collect()}
    assert [got[i]["labels"] for i in (1, 2, 3)] == ["mit", "", "gpl-3"] and 0.6 < got[1]["score"] < 1
    assert license_hits(documents(spark, [])).collect() == []
