"""The trained text scorers on labelled texts they have not seen."""

import numpy as np
import pyarrow as pa

from labelscope.llm import quality_model, toxicity
from labelscope.llm.sampling import fold
from labelscope.sources.files import read_table


def held_out(docs, labels, scores, label, limit):
    truth = {r.doc_id: r[label] for r in labels.collect()}
    return np.mean([(r.score >= limit) == truth[r.doc_id] for r in scores.collect() if r.doc_id in truth])


def test_toxicity_on_unseen_texts(spark, data_root):
    docs, labels = (read_table(spark, f"{data_root}/sf0.1", t) for t in ("documents", "labels"))
    model = toxicity.train_toxicity(docs, labels.where(fold("doc_id", 5) != 0))
    unseen = docs.join(labels.where(fold("doc_id", 5) == 0).select("doc_id"), "doc_id")
    scores = toxicity.with_scores(unseen, model, "score")
    assert held_out(docs, labels.where(fold("doc_id", 5) == 0), scores, "toxic", 0.5) > 0.97


def test_toxicity_finds_gapped_and_padded_insults():
    # Made-up sentences around two insults.
    clean = [f"the {a} of {b} was here" for a in ("garden", "letter", "window", "harbour") for b in ("morning", "winter", "paper", "silver")]
    toxic = [x.replace("was", w) for x in clean for w in ("blockhead", "numbskull")]
    model = toxicity.fit_toxicity([(t, 0) for t in clean] + [(t, 1) for t in toxic])
    asked = ["a b.l.o.c.k.h.e.a.d there", "n u m b s k u l l", "you blockxhead", "the silver window", "", None]
    assert (model.scores(pa.array(asked)) > 0.5).tolist() == [True, True, True, False, False, False]


def test_toxicity_finds_short_and_disguised_insults():
    # Made-up sentences around three insults, one of them short.
    clean = [f"the {a} of {b} was here" for a in ("garden", "letter", "window", "harbour") for b in ("morning", "winter", "paper", "silver")]
    toxic = [x.replace("was", w) for x in clean for w in ("blockhead", "idiot", "git")]
    model = toxicity.fit_toxicity([(t, 0) for t in clean] + [(t, 1) for t in toxic])
    asked = ["you git", "you gxixt", "you ixdxixoxt", "you bxlqozcvkwhxezaqd", "idi\u2022ot", "idi\u200bot", "i. d. i. o. t.", "i \u2022 d \u2022 i \u2022 o \u2022 t"]
    assert (model.scores(pa.array(asked)) > 0.5).all()
    assert (model.scores(pa.array([*clean, "the window\u00a0of\u2003paper", "\u2022", "\u2022 . -"])) < 0.5).all()


def test_toxicity_with_one_label_is_constant():
    assert toxicity.fit_toxicity([("a", 0)]).scores(pa.array(["a", ""])).max() < 0.5
    assert len(toxicity.fit_toxicity([]).scores(pa.array(["a"]))) == 1


def test_quality_on_unseen_texts(spark, data_root):
    docs, labels = (read_table(spark, f"{data_root}/sf0.1", t) for t in ("documents", "labels"))
    model = quality_model.train_quality(docs, labels.where(fold("doc_id", 4) != 2))
    scores = quality_model.quality_scores(docs, model)
    assert scores.count() == docs.count()
    assert held_out(docs, labels.where(fold("doc_id", 4) == 2), scores, "quality", 0.7) > 0.97


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(3)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)
    model = quality_model.fit_additive(x[:3000], y[:3000])
    assert np.mean((model.scores(x[3000:]) > 0.5) == y[3000:]) > 0.9
    assert quality_model.fit_additive(x, y * 0).scores(x).max() < 0.01
