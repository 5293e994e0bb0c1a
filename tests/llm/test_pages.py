"""URL rules, page texts and toxicity grades on small rows made up here."""

import numpy as np

from geopanel.llm import toxicity, url_filter


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block"), ("b.org", "", "block"),
                                   ("com", "/x/y", "block"), (None, "/", "block")], "host string, path string, verdict string")
    cases = {
        "http://A.com/x/1?q": ("a.com", "/x/1", "a.com/x/", "block"), "https://n.a.com/x": ("n.a.com", "/x", "com/", "allow"),
        "http://c.com/x/yz": ("c.com", "/x/yz", "com/x/y", "block"), "ftp://q.b.org#f": ("q.b.org", "", "b.org", "block"),
        "http://com": ("com", "", None, "allow"), "nothing": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://xa.com/x/": ("xa.com", "/x/", "com/", "allow"), "": ("", "", None, "allow"),
    }
    rows = [(k, u, "r") for k, u in enumerate(cases)] + [(0, next(iter(cases)), "r")]
    found = url_filter.filter_urls(spark.createDataFrame(rows, "page_id bigint, url string, rule string"), rules).collect()
    assert sorted(map(str, found)) == sorted(str(f) for f in found) and len(found) == len(rows)
    wanted = list(cases.values())
    assert all(tuple(r)[1:] == wanted[r.page_id] for r in found)


def test_toxicity_of_unseen_texts(spark):
    """Insults and texts are made up for the test."""
    rng = np.random.default_rng(3)
    plain, rude = [f"word{k}" for k in range(200)], ["dolt", "oaf", "lout", "boor"]
    rows = []
    for k in range(800):
        bad = k % 5 == 0
        text = [*rng.choice(plain, 30), *(rng.choice(rude, rng.integers(2, 6)) if bad else [])]
        rows.append((k, " ".join(rng.permutation(text).tolist()), int(bad)))
    rows += [(9000, None, 0), (9001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.learn_toxicity(docs, docs.where("doc_id < 400 OR doc_id >= 9000").select("doc_id", "toxic"))
    found = toxicity.grade_toxicity(docs, model).toPandas().set_index("doc_id")
    assert (found.toxic.loc[400:799] == (found.loc[400:799].index % 5 == 0)).mean() > 0.98
    assert not found.toxic[9000] and not found.toxic[9001]
    assert (np.diff(model.thresholds) >= 0).all()
    nothing = toxicity.learn_toxicity(docs, docs.select("doc_id", "toxic").where("toxic = 7"))
    assert not toxicity.grade_toxicity(docs, nothing).toPandas().toxic.any()
