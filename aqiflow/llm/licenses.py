"""License notices found by ordered signature rules.

Rules are regular expressions over a text's words, lower-cased and separated by
single spaces.  Every rule has a keyword that all its matches hold.  One search
for all keywords leaves of a text the words around them, mostly none, and of the
rules only those are tried whose keyword is there.  Where one detection lies
within another, the rule of higher priority wins, else the longer detection.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqiflow.llm.native_words import NON_WORD, lower_ascii

# Phrases that always count: words and label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label, keyword and name of each license, as a pattern over words.
LICENSES = [
    ("0bsd", "0bsd", r"0bsd"),
    ("0bsd", "zero clause", r"(?:zero clause bsd|bsd zero clause)(?: license)?"),
    ("afl", "academic free", r"academic free license(?: v(?:ersion)?)?(?: 3 0)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public license(?: v(?:ersion)? ?3)?"),
    ("agpl", "agpl", r"(?:gnu )?agpl(?: ?v?3)?(?: 0)?"),
    ("apache", "apache", r"apache(?: software)?(?: license)?(?: v(?:ersion)?)? ?2(?: 0)?"),
    ("apache", "apache", r"apache software license"),
    ("apsl", "apple public", r"apple public source license"),
    ("artistic", "artistic", r"(?:perl )?artistic license(?: 2 0)?"),
    ("beerware", "beer", r"beer ?ware(?: license)?"),
    ("blueoak", "blue oak", r"blue oak model license(?: 1 0 0)?"),
    ("bsd", "bsd", r"(?:new |modified |simplified |revised )?bsd(?: [234] clause)?(?: license)?"),
    ("bsd", "berkeley", r"berkeley software distribution(?: license)?"),
    ("bsl", "boost", r"boost software license(?: version)?(?: 1 0)?"),
    ("busl", "business source", r"business source license(?: 1 1)?"),
    ("cc-by", "creative commons", r"creative commons attribution(?: [1-4] [0-9])?(?: international| unported)?"),
    ("cc-by-nc", "noncommercial", r"(?:creative commons attribution|cc by) noncommercial(?: [1-4] 0)?"),
    ("cc-by-nc", "cc by nc", r"cc by nc(?: [1-4] 0)?"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd(?: [1-4] 0)?"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa(?: [1-4] 0)?"),
    ("cc-by-nd", "cc by nd", r"cc by nd(?: [1-4] 0)?"),
    ("cc-by-sa", "cc by sa", r"cc by sa(?: [1-4] 0)?"),
    ("cc-by-sa", "sharealike", r"creative commons attribution sharealike(?: [1-4] 0)?"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "creative commons zero", r"creative commons zero"),
    ("cddl", "common development", r"common development and distribution license(?: 1 [01])?"),
    ("cddl", "cddl", r"cddl(?: 1 [01])?"),
    ("cecill", "cecill", r"cecill(?: [abc])?(?: 2 [01])?"),
    ("cpal", "common public attribution", r"common public attribution license"),
    ("cpl", "common public license", r"common public license(?: 1 0)?"),
    ("ecl", "educational community", r"educational community license"),
    ("edl", "eclipse distribution", r"eclipse distribution license"),
    ("elastic", "elastic license", r"elastic license(?: 2 0)?"),
    ("epl", "eclipse public", r"eclipse public license(?: v?(?:ersion)?)?(?: ?[12](?: 0)?)?"),
    ("eupl", "european union public", r"european union public licen[cs]e(?: 1 [12])?"),
    ("fdl", "free documentation", r"(?:gnu )?free documentation license"),
    ("gpl", "general public", r"(?:gnu )?general public license(?: v(?:ersion)?)?(?: ?[123](?: 0)?)?(?: or (?:any )?later)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl(?: ?v?[123])?(?: 0)?(?: or later| only)?"),
    ("isc", "isc", r"isc license"),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public license(?: v(?:ersion)?)?(?: ?[23](?: [01])?)?"),
    ("lgpl", "library general", r"(?:gnu )?library general public license"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl(?: ?v?[23])?(?: [01])?(?: or later| only)?"),
    ("lppl", "latex project", r"latex project public license"),
    # "mit" alone is a common German word.
    ("mit", "mit licen", r"mit licen[cs]e"),
    ("mit", "mit style", r"mit style licen[cs]e"),
    ("mit", "mit x11", r"mit x11(?: style)? licen[cs]e"),
    ("mit", "mit expat", r"mit expat(?: style)? licen[cs]e"),
    ("mpl", "mozilla", r"mozilla public license(?: v(?:ersion)?)?(?: ?[12](?: [01])?)?"),
    ("mpl", "mpl", r"mpl(?: ?v?[12])(?: [01])?"),
    ("ms-pl", "microsoft public", r"microsoft public license"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal license"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source license"),
    ("odbl", "open database", r"open database licen[cs]e"),
    ("ofl", "open font", r"(?:sil )?open font license(?: 1 1)?"),
    ("osl", "open software license", r"open software license(?: 3 0)?"),
    ("php", "php license", r"php license(?: 3 01)?"),
    ("postgresql", "postgresql", r"postgresql license"),
    ("psf", "python software foundation", r"python software foundation license"),
    ("public-domain", "public domain", r"public domain"),
    ("sspl", "server side public", r"server side public license"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("upl", "universal permissive", r"universal permissive license"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
]

# Short names that mean a license only after "license:" or an SPDX tag; the others are found by LICENSES alone.
SHORT_NAMES = {
    "afl": "afl", "apsl": "apsl", "artistic": "artistic", "blueoak": "blueoak", "bsl": "bsl", "busl": "busl", "cpal": "cpal",
    "cpl": "cpl", "ecl": "ecl", "elastic": "elastic", "epl": "epl", "eupl": "eupl", "gfdl": "fdl", "isc": "isc", "lppl": "lppl",
    "mit": "mit", "mpl": "mpl", "ms pl": "ms-pl", "ms rl": "ms-rl", "ncsa": "ncsa", "odbl": "odbl", "ofl": "ofl", "osl": "osl",
    "php": "php", "postgresql": "postgresql", "psf": "psf", "python 2 0": "psf", "sspl": "sspl", "upl": "upl", "zlib": "zlib",
}

# Label and words of license texts that need not name their license; the words before "|" are the keyword.
TEXTS = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software|"),
    ("bsl", "permission is hereby granted free of charge to any person or organization obtaining a copy|"),
    ("ofl", "permission is hereby granted free of charge to any person obtaining a copy of the font software|"),
    ("upl", "permission is hereby granted to any person obtaining a copy of this software|"),
    ("bsd", "redistribution and use in source and binary forms|"),
    ("isc", "permission to use copy modify and| (?:or )?distribute this software for any purpose with or without fee "
            "is hereby granted provided"),
    ("0bsd", "permission to use copy modify and| (?:or )?distribute this software for any purpose with or without fee "
             "is hereby granted the software"),
    ("postgresql", "for any purpose without fee and without a written agreement is hereby granted|"),
    ("zlib", "without any express or implied warranty in no event will the authors be held liable|"),
    ("unlicense", "this is free and unencumbered software released into the public domain|"),
    ("beerware", "as long as you retain this notice you can do whatever you want with this stuff|"),
]

# Ways to state a license, the surest first: priority, confidence and pattern around the name.
STATEMENTS = [
    (1, 1.0, r"spdx license identifier (?:{name})"),
    (2, 0.95, r"(?:licensed|released|distributed|available|published|provided|covered) (?:to you )?(?:under|by) "
              r"(?:the )?(?:terms (?:and conditions )?of )?(?:the )?(?:{name})"),
    (3, 0.9, r"(?:{name}) (?:see|as published by|applies|governs|you may (?:not )?(?:use|obtain|copy))"),
    (4, 0.6, r"(?:{name})"),
]
_FOUND = "array<struct<start:int,end:int,priority:int,confidence:double,label:string>>"


def rules() -> list[tuple[str, str, int, float, str]]:
    """Label, keyword, priority, confidence and pattern of every rule."""
    named = [(label, keyword, priority, confidence, around.format(name=name))
             for priority, confidence, around in STATEMENTS for label, keyword, name in LICENSES]
    short = [rule for name, label in SHORT_NAMES.items() for rule in (
        (label, f"license identifier {name}", 1, 1.0, f"spdx license identifier {name}"),
        (label, f"license {name}", 3, 0.9, f"license {name}"),
        (label, f"licence {name}", 3, 0.9, f"licence {name}"))]
    texts = [(label, words.split("|")[0], 2, 0.95, words.replace("|", "", 1)) for label, words in TEXTS]
    return [(*rule, f"(?<= )(?:{pattern})(?= )") for *rule, pattern in [*named, *short, *texts]]


def _tag_each_name(words: Column) -> Column:
    """SPDX expressions with the tag before each of their names, so that later ones are stated like the first."""
    tag = "spdx license identifier "
    # \\G goes on where the match before ended, so only names that follow a tag count.
    tagged = F.regexp_replace(words, rf"((?<= ){tag}|\G(?!^))([a-z]+(?: [0-9]+)*(?: clause)?) (?:or|and) (?=[a-z0-9])", f"$1$2 {tag}")
    return F.when(F.contains(words, F.lit(tag)), tagged).otherwise(words)


def _rule_array(table: list[tuple[str, str, int, float, str]]) -> Column:
    names = ("label", "keyword", "priority", "confidence", "pattern")
    return F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, row)]) for row in table])


def _keyword_start(table: list[tuple[str, str, int, float, str]]) -> str:
    """Pattern of the space before any rule's keyword; grouped by initial, most words fail at their first letter."""
    initials: dict[str, set[str]] = {}
    for _, keyword, *_ in table:
        initials.setdefault(keyword[0], set()).add(re.escape(keyword[1:]).replace(r"\ ", " "))
    return " (?=" + "|".join(f"{c}(?:{'|'.join(sorted(rest))})" for c, rest in sorted(initials.items())) + ")"


def _n_spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def _around_keywords(parts: Column, table: list[tuple[str, str, int, float, str]]) -> Column:
    """A text split before its keywords, joined again without words too far from any to be in a match; a line break for them."""
    reach = max(pattern.count(" ") for *_, pattern in table) + 2  # no pattern repeats words, so its spaces bound a match
    near = F.transform(parts, lambda p: F.when(_n_spaces(p) <= 2 * reach, p).otherwise(
        F.concat(F.substring_index(p, " ", reach), F.lit(" \n "), F.substring_index(p, " ", -reach))))
    return F.array_join(near, " ")


def _detections(text: str, table: Column) -> Column:
    """All matches of the rules whose keyword the text holds, positions in words.

    ``text`` names a column: every rule reads it, and an expression would be evaluated anew for each.
    """

    def of_rule(rule: Column) -> Column:
        # The text between matches tells how many words stand before each.
        between = F.split(text, rule["pattern"], -1)
        matches = F.regexp_extract_all(text, rule["pattern"], F.lit(0))
        start = F.struct(F.lit(-1).alias("at"), F.array().cast(_FOUND).alias("found"))
        # What follows the last match has none beside it.
        pairs = F.zip_with(between, matches, lambda b, m: F.struct(b.alias("between"), m.alias("match")))

        def add(state: Column, x: Column) -> Column:
            first = state["at"] + _n_spaces(x["between"])
            n = _n_spaces(x["match"])
            found = F.struct(first.alias("start"), (first + n + 1).alias("end"), rule["priority"].alias("priority"),
                             rule["confidence"].alias("confidence"), rule["label"].alias("label"))
            return F.when(x["match"].isNull(), state).otherwise(
                F.struct((first + n).alias("at"), F.concat(state["found"], F.array(found)).alias("found")))

        return F.aggregate(pairs, start, add, lambda s: s["found"])

    return F.flatten(F.transform(F.filter(table, lambda r: F.contains(F.col(text), r["keyword"])), of_rule))


def _resolve(found: Column) -> Column:
    """Drop detections within others; the higher priority (the lower number) wins, else the longer."""
    ordered = F.array_sort(F.transform(found, lambda x: F.struct(
        x["start"].alias("start"), (-x["end"]).alias("back"), x["priority"].alias("priority"),
        x["confidence"].alias("confidence"), x["label"].alias("label"))))

    def keep(kept: Column, x: Column) -> Column:
        last = F.element_at(kept, -1)
        within = (F.size(kept) > 0) & (x["back"] >= last["back"])
        return (F.when(~F.coalesce(within, F.lit(False)), F.concat(kept, F.array(x)))
                .when(x["priority"] < last["priority"], F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(x)))
                .otherwise(kept))

    empty = F.array().cast("array<struct<start:int,back:int,priority:int,confidence:double,label:string>>")
    return F.aggregate(ordered, empty, lambda kept, x: F.when(F.size(kept) == 0, F.array(x)).otherwise(keep(kept, x)))


def license_report(docs: DataFrame) -> DataFrame:
    """Base phrases, labels and a confidence between 0 and 1 for every document.

    Null texts count as empty; texts without a notice have score 0, empty labels
    and null positions.  doc_id must be unique.
    """
    base = [(label, phrase, 0, 0.8, f"(?<= ){phrase}(?= )") for phrase, label in PHRASES.items()]
    table = rules()
    spaced = F.concat(F.lit(" "), F.trim(F.regexp_replace(lower_ascii(F.col("text")), NON_WORD, " ")), F.lit(" "))
    none = F.array().cast(_FOUND)
    # One column for each step: what later steps read more than once is then evaluated once.
    found = (docs.select("doc_id", F.coalesce(spaced, F.lit("  ")).alias("words"))
             .withColumn("parts", F.split(_tag_each_name(F.col("words")), _keyword_start([*base, *table]), -1))
             .select("doc_id", "words", F.when(F.size("parts") > 1, _around_keywords(F.col("parts"), table)).alias("near"))
             .select("doc_id", F.when(F.col("words") == "  ", 0).otherwise(_n_spaces(F.col("words")) - 1).cast("long").alias("n_words"),
                     F.when(F.col("near").isNull(), none).otherwise(_detections("words", _rule_array(base))).alias("base"),
                     F.when(F.col("near").isNull(), none).otherwise(_detections("near", _rule_array(table))).alias("more"))
             .withColumn("more", _resolve(F.col("more"))))

    def labels(*columns: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*columns))), ",")

    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        labels(F.col("base.label")).alias("base_labels"),
        labels(F.col("base.label"), F.col("more.label")).alias("labels"),
        F.coalesce(F.array_max(F.concat("base.confidence", "more.confidence")), F.lit(0.0)).alias("score"))
