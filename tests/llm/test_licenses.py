from wastelytics.llm import licenses

from .conftest import texts_of


def test_forms_of_known_licenses(spark, odd_docs, no_docs):
    known = licenses.known_licenses(spark)
    mit = next(r["text"] for r in known.collect() if r["license"] == "MIT" and "hereby granted" in r["text"])
    own = mit.replace("<year> <copyright holders>", "2020 Some One").upper().replace('"', "'").replace("SUBLICENSE", "sub-license")
    docs = texts_of(
        spark, own, f"Some words.\nReleased under the MIT Licence!\nMore words.\n{own}", "I like the MIT License", None, "",
        "Licensed under CC BY-NC 4.0.", own.replace("free of charge".upper(), "for money"),
    )
    found = {(r["doc_id"], r["license"], r["whole"]) for r in licenses.scan_licenses(docs, known).collect()}
    assert found == {(0, "MIT", True), (1, "MIT", False), (5, "CC-BY-NC-4.0", True)}
    assert licenses.scan_licenses(odd_docs, known).count() == licenses.scan_licenses(no_docs, known).count() == 0


def test_whole_long_licenses(spark):
    known = licenses.known_licenses(spark)
    texts = {}
    for row in known.collect():
        texts[row["license"]] = max(texts.get(row["license"], ""), row["text"], key=len)
    names = ["Apache-2.0", "BSD-3-Clause", "CC-BY-SA-4.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    docs = texts_of(spark, *[texts[name].replace("\n", " \r\n  ") for name in names], texts["GPL-3.0"].split("END OF TERMS")[0])
    assert all(len(texts[name]) > 1400 for name in names)
    found = {(r["doc_id"], r["license"]) for r in licenses.scan_licenses(docs, known).collect() if r["whole"]}
    assert found == set(enumerate([*names, "GPL-3.0"]))
