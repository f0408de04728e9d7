"""Personal data replaced by surrogates of the same kind.

An entity's surrogate is drawn from a keyed hash of its normal form, so one person,
number or address gets the same surrogate in every document, in whatever
format it is written there.  Different entities get different surrogates.  Numbers and IP addresses are exchanged among
those of their form by a keyed one-to-one mapping that leaves none as it is.  Names and e-mail addresses are
drawn; those that clash with each other or with real ones are drawn again, and longer, until none do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.llm.common import documents, saved

MALE = r"Mr|Mister|Sir|Lord|Herrn?|Monsieur|Señor|Sr|Don|Господин"
FEMALE = r"Mrs|Ms|Miss|Madam|Lady|Dame|Frau|Madame|Mme|Mademoiselle|Mlle|Señora|Sra|Señorita|Srta|Doña|Госпожа"
EITHER = r"Dr|Doctor|Prof|Professor|Rev|Reverend|Capt|Captain|Col|Colonel|Gen|General|Lt|Lieutenant|Sgt|Sergeant|Judge|Senator|Sen|President|Doktor|Docteur|Professeur|Dra|Profesora?|Доктор|Профессор"
TITLES = rf"(?:(?:{FEMALE}|{MALE}|{EITHER})\.? )+"
#: Words that start a sentence after an abbreviation that only looks like a title, as in "Elm Dr. The".
NO_NAME = r"(?:The|This|That|These|Those|There|It|We|They|His|Her|Its|And|But|If|For|From|With|When)(?![\w'’-])"
#: Ordinary words that are also names: names only after a title.
ORDINARY = rf"^{NO_NAME}$|^(?:He|She|You|An|In|On|At|Or|As|To|Of|Then|Der|Die|Das|Ein|Eine|Er|Sie|Es|Und|Im|Le|La|Les|Un|Une|Il|Elle|Et|En|El|Los|Las|Una)$"
CAPITALIZED = r"(?:\p{Lu}['’])?(?:\p{Lu}[\p{Ll}\p{M}]+)+"
NAME_WORD = rf"{CAPITALIZED}(?:-{CAPITALIZED})*"
#: Parts between names, and initials, which stay as they are.
BETWEEN = r"(?:(?:\p{Lu}\.|von|van|vom|zu|zur|der|den|de|del|della|di|da|dos|du|la|le|el|al|bin|ibn|ter|ten) )*"
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
IP = rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?![\d]|\.\d)"
#: With a plus sign, at least seven digits: "+1250 points" is no phone number.
PHONE = r"\+(?=(?:[ .()-]{0,2}\d){7})\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){1,4}(?!\d)|(?<![\w(])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)"
TAX_ID = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
CARD = r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])"
NAME = rf"(?=\p{{Lu}})(?<!\w)(?!(?:Dr|Sr)\. {NO_NAME}){TITLES}{BETWEEN}{NAME_WORD}(?: {BETWEEN}{NAME_WORD})*"
#: Each starts with a look at the next character, which at most places of a text is enough to go on.
NUMBER = rf"(?=[\d+(])(?:(?:{IP})|(?:{TAX_ID})|(?:{PHONE})|(?:{CARD}))"
#: Alternatives are tried in this order; a match is of the first kind that fits it whole.
ENTITY = f"(?:{EMAIL})|{NUMBER}|(?:{NAME})"

HEX = "0123456789abcdef"
#: Letters of surrogate names by script: consonants and vowels for the digits of a hash, endings of given names.
SCRIPTS = {"latin": ("bdfgklmnprstvzhj", "aeiouaeiouaeioua", "an", "a"), "cyrillic": ("бдфгклмнпрствзхж", "аеиоуаеиоуаеиоуа", "ан", "а")}


def kind_of(match: Column) -> Column:
    kind = F.when(match.contains("@"), "email").when(match.rlike(r"^(?:\d{1,3}\.){3}\d{1,3}$"), "ip").when(match.rlike(r"^\d{3}-\d{2}-\d{4}$"), "tax_id")
    kind = kind.when(match.rlike(r"^\p{L}"), "name").when(match.rlike(r"^[+(]|^\d{3}[.-]\d{3}[.-]\d{4}$"), "phone")
    return kind.otherwise("card")


def digits_of(match: Column) -> Column:
    return F.regexp_replace(match, r"\D", "")


def name_words(match: Column) -> Column:
    """The words of a name without its titles, initials and particles."""
    return F.regexp_extract_all(F.regexp_replace(match, rf"^{TITLES}", ""), F.lit(rf"(?<![\w'’-]){NAME_WORD}"), F.lit(0))


def entity(kind: Column, normal: Column) -> Column:
    return F.struct(kind.alias("kind"), normal.alias("normal"))


def named(match: Column) -> Column:
    """The entities in a name after a title: one for each of its words, the last of which is the family's."""
    words = name_words(match)
    titles = F.regexp_extract(match, rf"^{TITLES}", 0)
    given = F.when(titles.rlike(rf"(?<!\w)(?:{FEMALE})(?!\w)"), "given_f").when(titles.rlike(rf"(?<!\w)(?:{MALE})(?!\w)"), "given_m").otherwise("given")
    return F.transform(words, lambda word, k: entity(F.when(k == F.size(words) - 1, "family").otherwise(given), word))


def entities_of(match: Column, names: Column) -> Column:
    """The entities in a match, as (kind, normal form).

    ``names`` are those that the document has after titles.  A name without a title is one of them, and a
    given name whose title leaves the gender open takes it from them.
    """
    kind = kind_of(match)

    def known(word: Column, kinds: list[str]) -> Column:
        found = [F.when(F.array_contains(names, entity(F.lit(k), word)), k) for k in kinds]
        return entity(F.coalesce(*found, F.lit("given")), word)

    titled = F.transform(named(match), lambda e: F.when(e["kind"] == "given", known(e["normal"], ["given_f", "given_m"])).otherwise(e))
    name = F.when(match.rlike(rf"^{TITLES}"), titled).otherwise(F.array(known(match, ["family", "given_f", "given_m"])))
    plain = F.when(kind == "email", F.lower(match)).when(kind == "ip", match).otherwise(F.regexp_replace(digits_of(match), r"^1(?=\d{10}$)", ""))
    return F.when(kind == "name", name).otherwise(F.array(entity(kind, plain)))


def has_email(text: Column) -> Column:
    return text.contains("@") & text.rlike(EMAIL)


def with_matches(docs: DataFrame) -> DataFrame:
    """``docs`` with _has, whether there is an entity in the text, and for those texts _names, the names after titles,
    _pattern, which finds all entities and these names without a title, and _matches, all that it finds."""
    docs = docs.withColumn("_has", has_email(F.col("text")) | F.col("text").rlike(f"{NUMBER}|{NAME}"))
    titled = F.when(F.col("_has") & F.col("text").rlike(NAME), F.flatten(F.transform(F.regexp_extract_all("text", F.lit(NAME), F.lit(0)), named)))
    names = F.array_distinct(F.coalesce(titled, F.array().cast("array<struct<kind:string,normal:string>>")))
    # longer names come first, so that of two that start alike the whole one is found
    words = F.filter(F.transform("_names", lambda e: e["normal"]), lambda word: ~word.rlike(ORDINARY))
    words = F.array_join(F.sort_array(F.array_distinct(words), asc=False), "|")
    pattern = F.when(words != "", F.concat(F.lit(ENTITY + r"|(?=\p{Lu})(?<!\w)(?:"), words, F.lit(r")(?!\w)"))).otherwise(ENTITY)
    matches = F.when(F.col("_has"), F.regexp_extract_all("text", F.col("_pattern"), F.lit(0)))
    return docs.withColumn("_names", names).withColumn("_pattern", pattern).withColumn("_matches", matches)


def exchanged(left: Column, right: Column, left_size: Column, right_size: Column, key: Column) -> Column:
    """The pair of numbers, each from 0 and below its size, that stands for (left, right).

    Three keyed steps mix the two halves, each adding to one a hash of the other.  Then one half moves on by one, and the
    steps are taken back.  All of this is one-to-one, and no pair stands for itself.
    """

    def step(state: Column, turn: Column) -> Column:
        moves_left = F.abs(turn) == 2
        other = F.when(moves_left, state["right"]).otherwise(state["left"])
        drawn = F.conv(F.substring(F.sha2(F.concat_ws("|", key, F.abs(turn), other), 256), 1, 14), 16, 10).cast("bigint")
        amount = F.when(turn == 0, 1).when(turn > 0, drawn).otherwise(-drawn)
        moved_left = F.when(moves_left, F.pmod(state["left"] + amount, left_size)).otherwise(state["left"])
        moved_right = F.when(moves_left, state["right"]).otherwise(F.pmod(state["right"] + amount, right_size))
        return F.struct(moved_left.alias("left"), moved_right.alias("right"))

    return F.aggregate(F.array(*map(F.lit, (1, 2, 3, 0, -3, -2, -1))), F.struct(left.cast("bigint").alias("left"), right.cast("bigint").alias("right")), step)


def exchanged_digits(digits: Column, key: Column) -> Column:
    """As many digits that stand for ``digits``, at least two."""
    half = F.shiftright(F.length(digits), 1)
    rest = F.length(digits) - half
    pair = exchanged(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), F.pow(F.lit(10), half).cast("bigint"), F.pow(F.lit(10), rest).cast("bigint"), F.concat_ws("|", key, F.length(digits)))
    return F.transform(F.array(pair), lambda p: F.concat(F.lpad(p["left"].cast("string"), half, F.lit("0")), F.lpad(p["right"].cast("string"), rest, F.lit("0"))))[0]


def check_digit(front: Column) -> Column:
    """The digit that makes a card number valid: every second digit before it, from the right, counts double."""
    weighed = F.transform(F.reverse(F.split(front, "")), lambda d, k: F.when(k % 2 == 0, F.floor(d.cast("int") / 5) + d.cast("int") * 2 % 10).otherwise(d.cast("int").cast("bigint")))
    return (10 - F.aggregate(weighed, F.lit(0).cast("bigint"), lambda a, d: a + d) % 10) % 10


def surrogate(kind: Column, normal: Column, attempt: Column, key: str) -> Column:
    """The normal form of an entity's surrogate at its n-th drawing."""
    drawn = F.sha2(F.concat_ws("|", F.lit(key), kind, attempt, normal), 256)
    own_key = F.concat_ws("|", F.lit(key), kind)
    octets = F.transform(F.split(normal, r"\."), lambda o: o.cast("int"))
    address = exchanged(F.get(octets, 0) * 256 + F.get(octets, 1), F.get(octets, 2) * 256 + F.get(octets, 3), F.lit(65536), F.lit(65536), own_key)
    address = F.transform(F.array(address), lambda a: F.concat_ws(".", *(F.shiftright(a[half], shift) % 256 for half in ("left", "right") for shift in (8, 0))))[0]

    def syllables(count: int, script: str) -> Column:
        consonants, vowels, _, _ = SCRIPTS[script]
        letters = [F.translate(F.substring(drawn, k + 1, 1), HEX, (consonants, vowels)[k % 2]) for k in range(2 * count)]
        return F.concat(*letters)

    def name(script: str) -> Column:
        _, _, male, female = SCRIPTS[script]
        longer = F.when(attempt > 3, F.reverse(syllables(3, script))).otherwise("")
        return F.initcap(F.concat(syllables(4, script), longer, F.when(kind == "given_m", male).when(kind == "given_f", female).otherwise("")))

    domain = F.translate(F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.substring_index(normal, "@", -1)), 256), 1, 8), HEX, SCRIPTS["latin"][0])
    front = F.substring(normal, F.lit(1), F.length(normal) - 1)
    # a valid card number gets a valid one, and others stay as far from valid as they are
    off = F.substring(normal, F.length(normal), F.lit(1)).cast("int") - check_digit(front)
    card = F.transform(F.array(exchanged_digits(front, own_key)), lambda new: F.concat(new, F.pmod(check_digit(new) + off, F.lit(10)).cast("string")))[0]
    return (
        F.when(kind == "email", F.concat(syllables(6, "latin"), F.lit("@"), domain, F.lit(".example")))
        .when(kind == "ip", address)
        .when(kind == "tax_id", exchanged_digits(normal, own_key))
        .when(kind == "phone", F.concat(F.substring(normal, 1, 1), exchanged_digits(F.substring(normal, F.lit(2), F.length(normal)), own_key)))
        .when(kind == "card", card)
        .when(normal.rlike(r"\p{IsCyrillic}"), name("cyrillic"))
        .otherwise(name("latin"))
    )


def written_like(match: Column, digits: Column) -> Column:
    """``digits`` in the places of the digits of ``match``."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def write(state: Column, char: Column) -> Column:
        digit = F.struct(F.concat(state["text"], F.substring(digits, state["next"], F.lit(1))).alias("text"), (state["next"] + 1).alias("next"))
        return F.when(char.rlike(r"\d"), digit).otherwise(F.struct(F.concat(state["text"], char).alias("text"), state["next"].alias("next")))

    return F.aggregate(F.split(match, ""), start, write, lambda state: state["text"])


def renamed(match: Column, words: Column, new: Column) -> Column:
    """A name with its ``words``, which come in this order, replaced by ``new``; titles and all between stay."""
    titles = F.regexp_extract(match, rf"^{TITLES}", 0)
    start = F.struct(titles.alias("done"), F.substring(match, F.length(titles) + 1, F.length(match)).alias("rest"))

    def put(state: Column, pair: Column) -> Column:
        at = F.position(pair["word"], state["rest"])
        done = F.concat(state["done"], F.substring(state["rest"], F.lit(1), at - 1), pair["new"])
        return F.struct(done.alias("done"), F.substring(state["rest"], at + F.length(pair["word"]), F.length(state["rest"])).alias("rest"))

    pairs = F.zip_with(words, new, lambda word, n: F.struct(word.alias("word"), n.alias("new")))
    return F.aggregate(pairs, start, put, lambda state: F.concat(state["done"], state["rest"]))


def clashing(entities: DataFrame, key: str) -> DataFrame:
    """(kind, normal, attempt) of the names and e-mail addresses in ``entities`` (kind, normal, each once) that must be drawn more than once."""
    entities = entities.filter(~F.col("kind").isin("ip", "tax_id", "phone", "card"))
    current = entities.withColumn("attempt", F.lit(0))
    real = entities.select("kind", F.col("normal").alias("drawn"), F.lit(True).alias("is_real"))
    while True:
        drawn = current.withColumn("drawn", surrogate(F.col("kind"), F.col("normal"), F.col("attempt"), key))
        turn = F.row_number().over(Window.partitionBy("kind", "drawn").orderBy("attempt", "normal"))
        clash = (F.col("turn") > 1) | F.col("is_real").isNotNull()
        checked = saved(drawn.withColumn("turn", turn).join(real, ["kind", "drawn"], "left").select("kind", "normal", "attempt", clash.alias("clash")))
        if not checked.filter("clash").limit(1).count():
            return checked.filter("attempt > 0").select("kind", "normal", "attempt")
        current = checked.select("kind", "normal", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in its column text, and the column n_entities.

    Replaces e-mail and IP addresses, phone, card and tax numbers, and names after a title, also
    where the same document has them without one; their surrogates keep gender and script.  All else in the text stays as it
    is; a null text stays null with 0 entities.  Other columns are kept, repeated rows as well.
    The same ``key`` gives the same surrogates in later runs, but for entities drawn again.
    """
    found = F.flatten(F.transform("_matches", lambda match: entities_of(match, F.col("_names"))))
    # numbers are exchanged one to one and never clash
    may_clash = docs.filter(has_email(F.col("text")) | F.col("text").rlike(NAME))
    seen = with_matches(may_clash).select("doc_id", F.explode(found).alias("e")).select("doc_id", "e.kind", "e.normal")
    again = clashing(saved(seen.select("kind", "normal").distinct()), key)
    ready = docs.drop("n_entities")
    if again.limit(1).count():
        tries = F.map_from_entries(F.collect_set(F.struct(F.concat_ws("|", "kind", "normal"), "attempt")))
        ready = ready.join(seen.join(again, ["kind", "normal"]).groupBy("doc_id").agg(tries.alias("_tries")), "doc_id", "left")
    else:
        ready = ready.withColumn("_tries", F.lit(None).cast("map<string,int>"))
    ready = with_matches(ready)

    def drawn(entity: Column) -> Column:
        attempt = F.coalesce(F.try_element_at("_tries", F.concat_ws("|", entity["kind"], entity["normal"])), F.lit(0))
        return surrogate(entity["kind"], entity["normal"], attempt, key)

    def written(match: Column) -> Column:
        entities = entities_of(match, F.col("_names"))
        new = F.transform(entities, drawn)
        kind = kind_of(match)
        return (
            F.when(kind == "name", renamed(match, F.transform(entities, lambda e: e["normal"]), new))
            .when(kind.isin("email", "ip"), new[0])
            .otherwise(written_like(match, F.concat(F.when(digits_of(match).rlike(r"^1\d{10}$"), "1").otherwise(""), new[0])))
        )

    gaps = F.split("text", F.col("_pattern"), F.lit(-1))
    text = F.array_join(F.zip_with(gaps, F.transform("_matches", written), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    return ready.select(
        *(F.when(F.col("_has"), text).otherwise(F.col("text")).alias("text") if c == "text" else ready[c] for c in docs.columns if c != "n_entities"),
        F.when(F.col("_has"), F.size("_matches")).otherwise(0).alias("n_entities"),
    )


def documents_without_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with surrogates for the personal data in their texts."""
    return replace_personal_data(documents(spark, base_dir).select("doc_id", "text"), key="sparkmine")
