"""Find licence notices in documents with ordered signature rules.

A rule is a pattern over the words of a text and belongs to one keyword, which
every notice of its kind contains. Texts without any keyword are done at once;
elsewhere only the words around a keyword are compared, and only with the rules
of that keyword, in order: the first that fits wins. A notice that lies inside a
longer one is part of it and dropped, unless its rule ranks higher.

Each licence has a line in ``NAMES``, each way to state one a line in
``NOTICES``; the rules are all combinations. Everything is built from Spark's own
functions, within each row, so nothing is shuffled.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.llm.phrase_index import words_of

REACH = 15  # words on each side of a keyword that a notice may cover

V = "(?:version |v ?)?"
THEN = "(?: only| or later| or any later version)?"
# label, name in lower-case words (a dot between digits parts words), keyword that stands in the name
NAMES = [
    ("agpl-3", f"gnu affero general public license {V}3(?: 0)?{THEN}", "affero"),
    ("agpl-3", f"agpl {V}3(?: 0)?{THEN}", "agpl"),
    ("agpl-3", "agplv3", "agplv3"),
    ("agpl", "gnu affero general public license", "affero"),
    ("lgpl-2.1", f"gnu (?:lesser|library) general public license {V}2 1{THEN}", "gnu"),
    ("lgpl-3", f"gnu lesser general public license {V}3(?: 0)?{THEN}", "gnu"),
    ("lgpl-2.1", f"lgpl {V}2 1{THEN}", "lgpl"),
    ("lgpl-3", f"lgpl {V}3(?: 0)?{THEN}", "lgpl"),
    ("lgpl", "gnu (?:lesser|library) general public license", "gnu"),
    ("lgpl", "lgpl", "lgpl"),
    ("gfdl-1.3", f"gnu free documentation license {V}1 3{THEN}", "gnu"),
    ("gfdl-1.2", f"gnu free documentation license {V}1 2{THEN}", "gnu"),
    ("gfdl", "gnu free documentation license", "gnu"),
    ("gpl-3", f"gnu general public license {V}3(?: 0)?{THEN}", "gnu"),
    ("gpl-2", f"gnu general public license {V}2(?: 0)?{THEN}", "gnu"),
    ("gpl-3", f"gnu gpl {V}3(?: 0)?{THEN}", "gnu"),
    ("gpl-2", f"gnu gpl {V}2(?: 0)?{THEN}", "gnu"),
    ("gpl-3", f"gpl {V}3(?: 0)?{THEN}", "gpl"),
    ("gpl-2", f"gpl {V}2(?: 0)?{THEN}", "gpl"),
    ("gpl-3", "gplv3", "gplv3"),
    ("gpl-2", "gplv2", "gplv2"),
    ("gpl", "gnu (?:general public license|gpl)", "gnu"),
    ("apache-2", f"apache(?: software)? (?:license )?{V}2(?: 0)?", "apache"),
    ("apache-1.1", f"apache(?: software)? (?:license )?{V}1 1", "apache"),
    ("apache", "apache(?: software)? license", "apache"),
    ("mit-0", "mit(?: license)? (?:no attribution|0)", "mit"),
    ("mit", "mit(?: x11| expat)? license", "license"),
    ("mit", "(?:expat|x11) license", "license"),
    ("bsd-4-clause", "(?:4|four) clause bsd", "bsd"),
    ("bsd-3-clause", "(?:3|three) clause bsd", "bsd"),
    ("bsd-2-clause", "(?:2|two) clause bsd", "bsd"),
    ("bsd-3-clause", "bsd 3 clause", "bsd"),
    ("bsd-2-clause", "bsd 2 clause", "bsd"),
    ("bsd-3-clause", "(?:new|modified|revised) bsd", "bsd"),
    ("bsd-2-clause", "(?:simplified|freebsd) bsd", "bsd"),
    ("bsd-0-clause", "(?:zero clause bsd|0bsd)", "bsd"),
    ("bsd", "bsd(?: style)? license", "bsd"),
    ("mpl-2", f"mozilla public license {V}2(?: 0)?", "mozilla"),
    ("mpl-1.1", f"mozilla public license {V}1 1", "mozilla"),
    ("mpl", "mozilla public license", "mozilla"),
    ("mpl-2", f"mpl {V}2(?: 0)?", "mpl"),
    ("epl-2", f"eclipse public license {V}2(?: 0)?", "eclipse"),
    ("epl-1", f"eclipse public license {V}1(?: 0)?", "eclipse"),
    ("epl", "eclipse public license", "eclipse"),
    ("eupl-1.2", f"european union public licen[cs]e {V}1 2", "european"),
    ("eupl", "european union public licen[cs]e", "european"),
    ("cddl-1", f"common development and distribution license(?: {V}1(?: 0)?)?", "common"),
    ("cpl-1", f"common public license(?: {V}1(?: 0)?)?", "common"),
    ("cc-by-nc-nd", "(?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial) (?:nd|no ?deriv(?:ative)?s?(?: works)?)(?: [1-4] [05])?", "c"),
    ("cc-by-nc-sa", "(?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial) (?:sa|share ?alike)(?: [1-4] [05])?", "c"),
    ("cc-by-nc", "(?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial)(?: [1-4] [05])?", "c"),
    ("cc-by-nd", "(?:cc|creative commons) (?:by|attribution) (?:nd|no ?deriv(?:ative)?s?(?: works)?)(?: [1-4] [05])?", "c"),
    ("cc-by-sa", "(?:cc|creative commons) (?:by|attribution) (?:sa|share ?alike)(?: [1-4] [05])?", "c"),
    ("cc-by", "(?:cc|creative commons) (?:by|attribution)(?: [1-4] [05])?", "c"),
    ("cc0", "(?:cc0|cc zero|creative commons zero)(?: 1 0)?", "c"),
    ("cc", "creative commons", "c"),
    ("isc", "isc license", "isc"),
    ("zlib", "zlib(?: libpng)? license", "zlib"),
    ("boost-1", f"boost software license(?: {V}1(?: 0)?)?", "boost"),
    ("artistic-2", f"artistic license {V}2(?: 0)?", "artistic"),
    ("artistic", "artistic license", "artistic"),
    ("python-2", f"(?:python software foundation|psf) license(?: {V}2)?", "license"),
    ("unlicense", "(?:the )?unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("openssl", "openssl license", "openssl"),
    ("php-3", f"php license(?: {V}3(?: 0[01]?)?)?", "php"),
    ("ofl-1.1", f"sil open font license(?: {V}1 1)?", "font"),
    ("odbl-1", f"open (?:data commons open )?database license(?: {V}1(?: 0)?)?", "database"),
    ("odc-by-1", "open data commons attribution license", "commons"),
    ("ogl-uk-3", f"open government licen[cs]e(?: {V}3(?: 0)?)?", "government"),
    ("ms-pl", "microsoft public license", "microsoft"),
    ("ms-rl", "microsoft reciprocal license", "microsoft"),
    ("osl-3", f"open software license(?: {V}3(?: 0)?)?", "open"),
    ("afl-3", f"academic free license(?: {V}3(?: 0)?)?", "academic"),
    ("upl-1", f"universal permissive license(?: {V}1(?: 0)?)?", "universal"),
    ("busl-1.1", f"business source license(?: {V}1 1)?", "business"),
    ("sspl-1", f"server side public license(?: {V}1)?", "server"),
    ("elastic-2", f"elastic license(?: {V}2(?: 0)?)?", "elastic"),
    ("openrail-m", "(?:bigscience |creativeml )?open ?rail(?: m)?(?: license)?", "o"),
    ("public-domain", "public domain", "domain"),
    ("all-rights-reserved", "all rights reserved", "reserved"),
]
# ways to state a licence, from the surest on, and how much a notice of each kind is worth
NOTICES = [
    ("spdx license identifier {}", 1.0),
    ("(?:licensed|released|distributed|available|published|provided|offered|shared|covered) (?:by [^ ]+ )?(?:under|by)(?: the)?(?: terms(?: and conditions)? of)?(?: an?| the)? {}(?: license)?", 0.95),
    ("(?:under|see|subject to)(?: the)?(?: terms(?: and conditions)? of)?(?: an?| the)? {}(?: license)?", 0.9),
    ("{}(?: license)?", 0.7),
]
# keywords of names that can begin in several ways
SEVERAL = {"c": ("cc", "cc0", "creative"), "o": ("openrail", "open", "rail")}


def rules() -> dict[str, list[dict[str, str | float | int]]]:
    """The rules of each keyword, the first choice first; a pattern marks its keyword with ``@``."""
    out: dict[str, list[dict[str, str | float | int]]] = {}
    for rank, (notice, worth) in enumerate(NOTICES):
        for label, name, keyword in NAMES:
            for word in SEVERAL.get(keyword, (keyword,)):
                marked, n = re.subn(rf"(?<![a-z0-9]){word}(?![a-z0-9])", f"@{word}", name, count=1)
                if n:
                    out.setdefault(word, []).append({"label": label, "pattern": f"(?<![^ ]){notice.format(f'(?:{marked})')}(?![^ ])", "worth": worth, "rank": rank})
    return out


def _places(words: str, phrase: list[str]) -> str:
    """Where the phrase stands in the array ``words``, as SQL."""
    wanted = ", ".join(f"'{w}'" for w in phrase)
    last = f"size({words}) - {len(phrase)}"
    return f"filter(if({last} >= 0, sequence(0, {last}), array()), i -> {words}[i] = '{phrase[0]}' and slice({words}, i + 1, {len(phrase)}) = array({wanted}))"


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str], text_col: str = "text") -> DataFrame:
    """All input columns with the licence notices of each text.

    ``phrases`` maps wordings to labels; each place where one stands is reported,
    whatever the rules say. Adds ``n_words long``, ``stated array<struct<at int,
    label string>>`` (places of the phrases) and ``notices array<struct<first int,
    last int, label string, worth double>>`` (what the rules found, in text order;
    ``worth`` is at most 1). Input columns of these names are replaced. Words are
    counted from 0. Null and empty texts have no words; repeated rows get equal
    answers; an empty table gives no rows.
    """
    table = rules()
    kinds = "map<string, array<struct<label: string, pattern: string, worth: double, rank: int>>>"
    others = [c for c in docs.columns if c not in ("n_words", "stated", "notices")]
    inner = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)]
    # generators keep Spark from splitting the text again wherever its words are used
    split = docs.select(*inner, F.explode(F.array(words_of(F.col(text_col)))).alias("words"))
    keys = F.array(*map(F.lit, sorted({*table, *(max(p.split(), key=len) for p in phrases)})))
    some = F.when(F.arrays_overlap("words", keys), F.col("words"))
    few = split.select("*", F.explode(F.array(some)).alias("w")).withColumn("rules", F.from_json(F.lit(json.dumps(table)), kinds))

    stated = ", ".join(f"transform({_places('w', p.split())}, i -> named_struct('at', i, 'label', '{label}'))" for p, label in phrases.items())
    anchors = ", ".join(f"'{w}'" for w in table)
    near = f"concat_ws(' ', slice(w, greatest(i - {REACH}, 0) + 1, least(i, {REACH})), concat('@', w[i]), slice(w, i + 2, {REACH}))"
    spots = f"transform(filter(if(size(w) > 0, sequence(0, size(w) - 1), array()), i -> w[i] in ({anchors})), i -> named_struct('at', i, 'near', {near}, 'rules', rules[w[i]]))"
    hits = f"transform({spots}, s -> named_struct('at', s.at, 'near', s.near, 'rule', get(filter(s.rules, r -> s.near rlike r.pattern), 0)))"
    spans = f"transform(filter({hits}, h -> h.rule is not null), h -> named_struct('at', h.at, 'rule', h.rule, 'text', regexp_extract(h.near, h.rule.pattern, 0)))"
    found = f"""transform({spans}, h -> named_struct('first', h.at - size(split(substring_index(h.text, '@', 1), ' ')) + 1,
        'last', h.at + size(split(substring_index(h.text, '@', -1), ' ')) - 1, 'rule', h.rule))"""
    # whatever covers a notice has its keyword within reach, so only the nearest ones are compared
    near_by = 2 * REACH + 1
    free = f"""filter(found, (f, i) -> not exists(
        slice(arrays_zip(found, sequence(1, size(found))), greatest(i - {near_by}, 0) + 1, 2 * {near_by} + 1),
        g -> g.found.first <= f.first and g.found.last >= f.last and g.found.rule.rank <= f.rule.rank and (
            g.found.last - g.found.first > f.last - f.first or g.found.rule.rank < f.rule.rank or g.`1` <= i)))"""
    marked = few.select("*", F.explode(F.array(F.expr(f"if(w is null, array(), {found})"))).alias("found"))
    return marked.select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(others)],
        F.size("words").cast("long").alias("n_words"),
        F.expr(f"if(w is null, array(), array_sort(concat({stated})))").alias("stated"),
        F.expr(f"if(size(found) = 0, array(), transform({free}, f -> named_struct('first', f.first, 'last', f.last, 'label', f.rule.label, 'worth', f.rule.worth)))").alias("notices"),
    )


def labels_of(stated: str = "stated", notices: str = "notices") -> Column:
    """All labels of a document, distinct and sorted."""
    return F.array_sort(F.array_distinct(F.concat(F.col(f"{stated}.label"), F.col(f"{notices}.label"))))
