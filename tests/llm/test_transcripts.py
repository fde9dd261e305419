"""Roles recovered from transcripts made up for this test."""

from __future__ import annotations

import itertools
import re

from pyspark.sql import functions as F

from logscope.llm.transcripts import _shape, parse_transcripts, render, split_marker, train_transcripts


def test_recovers_roles_from_markers_and_order(spark):
    talks = [([("user", f"Human: what is {i}?\nand more"), ("assistant", f"Bot: it is {i}.\n\nsee note"), ("user", "Human: thanks"), ("assistant", "Bot: bye")],) for i in range(60)]
    known = spark.createDataFrame(talks, "turns array<struct<role:string,text:string>>")
    model = train_transcripts(known)
    texts = [
        (1, "Human: hi?\nBot: hello\nmore\nHuman: ok"),
        (2, "human> hi?\nOther: hello"),
        (3, None),
        (4, "  \n"),
        (5, "\n".join(["Human: again", "Bot: yes"] * 5000)),
    ]
    out = parse_transcripts(spark.createDataFrame(texts, "conv_id long, text string"), model).withColumn("shown", render(F.col("turns")))
    rows = {r.conv_id: r for r in out.collect()}
    assert rows[1].shown == "<|user|>\nhi?\n<|assistant|>\nhello\nmore\n<|user|>\nok"
    assert [t.role for t in rows[2].turns][0] == "user"
    assert rows[3].turns == rows[4].turns == []
    assert [t.role for t in rows[5].turns] == ["user", "assistant"] * 5000
    assert parse_transcripts(out.select("conv_id", "shown").limit(0), model, text_col="shown").count() == 0
    assert train_transcripts(known.limit(0)).parse("Human: hi") == []


def test_only_speaker_markers_are_cut(spark):
    """A short word before a colon is part of what was said, unless it names the speaker of that turn."""
    talks = [([("user", f"User: Example: show {i}"), ("assistant", f"Bot: note: {i}"), ("user", "no marker here"), ("assistant", "https://a.example/b")],) for i in range(30)]
    talks += [([("user", "User: hi"), ("assistant", "Bot: hello")],)] * 100
    model = train_transcripts(spark.createDataFrame(talks, "turns array<struct<role:string,text:string>>"))
    assert model.speakers == {"user": "user", "bot": "assistant"}
    for text in ("Example: keep this word", "https://a.b/c", "User: Example: a\nBot: User: was here", "User: a\nBot) Bot: x"):
        said = " ".join(t for _, t in model.parse(text))
        assert said.split() == re.sub(r"(?m)^(User|Bot)[:)] ", "", text).split()


def test_viterbi_equals_trying_all_paths(spark):
    talks = [([("user", "Q: a?\nmore"), ("assistant", "A: b\n\nend"), ("user", "ok?")],), ([("assistant", "A: hello"), ("user", "what")],)]
    model = train_transcripts(spark.createDataFrame(talks, "turns array<struct<role:string,text:string>>"))
    for text in ("Q: x\ny?\nA: z\nfoo", "hm\n\nA: b?\nQ:", "one", "?\n?\n?\n?"):
        lines = text.split("\n")

        def score(path):
            seen = [model.marker[s, model.markers.get(split_marker(x)[0], 1)] + model.shape[s, _shape(x, lines[i - 1] if i else None)] for i, (s, x) in enumerate(zip(path, lines, strict=True))]
            return model.start[path[0]] + sum(seen) + sum(model.moves[a, b] for a, b in itertools.pairwise(path))

        best = max(map(score, itertools.product(range(4), repeat=len(lines))))
        assert abs(score(model.states(lines)) - best) < 1e-9
