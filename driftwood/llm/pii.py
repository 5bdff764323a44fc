"""Personal data replaced by keyed surrogates.

Detected e-mail addresses, phone, card and social security numbers, IP
addresses and titled names are replaced in place. A surrogate is computed
from a secret key and the entity's normal form, so every mention of an entity
anywhere gets the same surrogate. Surrogates that clash are found over the
whole corpus and drawn again. All work is done by column expressions and
joins inside Spark's own operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.matches import bound, gaps, matches
from driftwood.llm.storage import stored

_LOCAL = r"[\p{L}\p{N}._%+-]"
_MALE = r"Mr|Herr|Monsieur|Señor|Signor|Господин"
_FEMALE = r"Mrs|Ms|Miss|Frau|Madame|Mademoiselle|Señora|Señorita|Signora|Госпожа"
_NEUTRAL = r"Dr|Prof"
_TITLES = rf"(?:(?:{_MALE}|{_FEMALE}|{_NEUTRAL})\.? )+"
#: A name's word, such as Byron, McDonald, O'Brien or Anne-Marie, or an initial; particles may stand before it.
_WORD = r"(?:(?:van|von|de|der|den|del|della|di|da|la|le|ten|zu) )*(?:\p{Lu}\.(?= )|\p{Lu}(?:\p{L}|['’]\p{Lu})\p{L}*(?:[-'’]\p{Lu}\p{L}*)*)"

EMAIL = rf"(?<!{_LOCAL})(?=[\p{{L}}\p{{N}}]){_LOCAL}++@[\p{{L}}\p{{N}}-]++(?:\.[\p{{L}}\p{{N}}-]++)+"
ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])"
CARD = r"(?<![\w.+])(?:[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{13,19})(?!\w)"
SOCIAL = r"(?<![\w.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"
PHONE = (r"(?<![\w.])(?:(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|\+[0-9]{8,15}"
         r"|\+(?=(?:[ ./()-]{0,2}[0-9]){8})[0-9]{1,3}(?:[ ./-]\(?[0-9]{1,8}\)?){1,4})(?!\w|\.[0-9])")
NAME = rf"(?<!\p{{L}}){_TITLES}{_WORD}(?: {_WORD}){{0,3}}"

#: All entities; the alternatives exclude each other by their first characters or length.
ENTITY = "|".join([EMAIL, ADDRESS, CARD, SOCIAL, PHONE, NAME])

#: A text without a digit, an @ or a title holds no entity.
HINT = rf"[0-9@]|(?:{_MALE}|{_FEMALE}|{_NEUTRAL})\.? \p{{L}}"

#: Letters that stand for the sixteen hexadecimal digits of a digest.
_LATIN, _CYRILLIC = "aeioubdfglmnprst", "аеиоубдвглмнпрст"
_HEX = "0123456789abcdef"


def entity_kind(entity: Column) -> Column:
    digits = F.length(F.regexp_replace(entity, "[^0-9]", ""))
    return (F.when(entity.contains("@"), "email")
            .when(entity.rlike(r"^\p{L}"), "name")
            .when(entity.rlike(r"^[0-9]+(\.[0-9]+){3}$"), "address")
            .when(entity.rlike(r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), "social")
            .when(~entity.startswith("+") & (digits >= 13), "card")
            .otherwise("phone"))


def name_words(entity: Column) -> Column:
    """The words of a titled name, without titles and particles."""
    return F.filter(F.split(F.regexp_replace(entity, rf"^{_TITLES}", ""), " "), lambda word: word.rlike(r"^\p{Lu}"))


def entity_parts(entity: Column) -> Column:
    """Array of (kind, normal form): what must keep its identity.

    A name counts word by word, so "Ms Ada Byron" and "Ms Byron" share the
    surrogate of the family name. A phone number counts by its last ten
    digits, with or without a country code.
    """
    kind = entity_kind(entity)
    words = name_words(entity)
    given = F.when(entity.rlike(rf"^(?:{_FEMALE})\.? "), "female").when(entity.rlike(rf"^(?:{_MALE})\.? "), "male").otherwise("given")
    names = F.transform(words, lambda word, i: F.struct(
        F.when(i == F.size(words) - 1, "family").otherwise(given).alias("kind"), F.lower(word).alias("form")))
    digits = F.regexp_replace(entity, "[^0-9]", "")
    form = (F.when(kind == "email", F.lower(entity)).when(kind == "address", entity)
            .when(kind == "phone", F.right(digits, F.lit(10))).otherwise(digits))
    return (F.when(kind == "name", names)
            .otherwise(F.array(F.struct(kind.alias("kind"), form.alias("form")))))


def surrogate(part: Column, attempt: Column, secret: str) -> Column:
    """The normal form of a part's replacement: of its kind, script and length."""
    kind, form = part["kind"], part["form"]
    digest = F.sha2(F.concat_ws("|", F.lit(secret), kind, attempt, form), 256)
    digits = F.translate(digest, "abcdef", "012345")
    letters = F.when(form.rlike(r"\p{IsCyrillic}"), F.translate(digest, _HEX, _CYRILLIC)).otherwise(
        F.translate(digest, _HEX, _LATIN))

    def word(at: int, length: int) -> Column:
        return F.substring(letters, at, length)

    def octet(at: int) -> Column:
        return (F.conv(F.substring(digest, at, 4), 16, 10).cast("int") % 254 + 1).cast("string")

    local = F.substring_index(form, "@", 1)
    # letters and digits of the local part change in place, its punctuation stays
    local = F.array_join(F.transform(F.split(local, ""), lambda c, i: (
        F.when(c.rlike("[0-9]"), F.substr(digits, i % 48 + 1, F.lit(1)))
        .when(c.rlike(r"\p{L}"), F.substr(letters, i % 48 + 1, F.lit(1))).otherwise(c))), "")
    ending = F.when(kind == "female", F.when(form.rlike(r"\p{IsCyrillic}"), "на").otherwise("na")).when(
        kind == "male", F.when(form.rlike(r"\p{IsCyrillic}"), "ор").otherwise("or")).otherwise("")
    return (F.when(kind == "email", F.concat(local, F.lit("@"), F.translate(F.substring(digest, 50, 7), _HEX, _LATIN),
                                             F.lit(".example.com")))
            .when(kind == "address", F.concat_ws(".", octet(1), octet(5), octet(9), octet(13)))
            .when(kind == "social", F.concat(F.lit("9"), F.substring(digits, 1, 8)))
            .when(kind.isin("card", "phone"), F.concat((F.substring(digits, 1, 1).cast("int") % 8 + 2).cast("string"),
                                                       F.substr(digits, F.lit(2), F.length(form) - 1)))
            .otherwise(F.concat(word(1, 6), ending)))


def part_id(part: Column) -> Column:
    return F.concat_ws(":", part["kind"], part["form"])


def settled_surrogate(part: Column, attempts: Column | None, secret: str) -> Column:
    """The surrogate of the attempt that is free."""
    attempt = F.lit(0) if attempts is None else F.coalesce(F.get(F.map_values(F.map_filter(
        attempts, lambda k, _: k == part_id(part))), F.lit(0)), F.lit(0))
    return surrogate(part, attempt, secret)


def rename_later_mentions(text: Column, found: Column, attempts: Column | None, secret: str) -> Column:
    """``text`` with family names of the titled names in ``found`` replaced where they stand alone."""
    names = F.array_distinct(F.transform(F.filter(found, lambda e: (entity_kind(e) == "name") & ~e.endswith(".")),
                                         lambda e: F.element_at(name_words(e), -1)))
    return F.aggregate(names, text, lambda t, name: F.regexp_replace(
        t, F.concat(F.lit(r"(?<![\p{L}\p{N}@._-])"), name, F.lit(r"(?![\p{L}\p{N}@_])")), F.initcap(settled_surrogate(
            F.struct(F.lit("family").alias("kind"), F.lower(name).alias("form")), attempts, secret))))


def render(entity: Column, attempts: Column | None, secret: str) -> Column:
    """The entity's replacement in the entity's own format: punctuation, case, title, country code."""
    forms = F.transform(entity_parts(entity), lambda part: settled_surrogate(part, attempts, secret))
    kind = entity_kind(entity)
    form = F.get(forms, F.lit(0))
    # number the digits from the right, so that a country code before them stays
    count = F.length(F.regexp_replace(entity, "[^0-9]", ""))
    filled = F.aggregate(
        F.split(entity, ""), F.struct(F.lit("").alias("out"), (F.length(form) - count).alias("i")),
        lambda s, c: F.when(c.rlike("[0-9]"), F.struct(
            F.concat(s["out"], F.when(s["i"] >= 0, F.substr(form, s["i"] + 1, F.lit(1))).otherwise(c)).alias("out"),
            (s["i"] + 1).alias("i"))).otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["i"].alias("i"))),
        lambda s: s["out"])
    name = F.concat(F.regexp_extract(entity, rf"^{_TITLES}", 0), F.array_join(F.transform(forms, F.initcap), " "))
    email = F.when(entity == F.upper(entity), F.upper(form)).otherwise(form)
    return (F.when(kind == "email", email).when(kind == "name", name).when(kind == "address", form).otherwise(filled))


def entities(text: Column) -> Column:
    none = F.array().cast("array<string>")
    return F.when(text.rlike(HINT), matches(text, ENTITY)).otherwise(none)


def clashing_parts(docs: DataFrame, text: str, secret: str) -> DataFrame:
    """Parts whose first surrogate is taken: (id, attempt), the attempt that is free.

    Of parts that share a surrogate the first in order keeps it; a surrogate
    equal to a real entity of its kind is given up as well. Draws repeat until
    every part stands alone. Nearly always this table is empty or tiny.
    """
    parts = (docs.select(F.explode(F.array_distinct(entities(F.col(text)))).alias("entity")).distinct()
             .select(F.explode(entity_parts(F.col("entity"))).alias("part")).distinct()
             .select("part", F.lit(0).alias("attempt")))
    parts = stored(parts, "private-parts")
    while True:
        drawn = parts.select("part", "attempt", F.concat_ws(
            ":", "part.kind", surrogate(F.col("part"), F.col("attempt"), secret)).alias("drawn"))
        owner = F.struct("attempt", "part")
        shared = drawn.groupBy("drawn").agg(F.count(F.lit(1)).alias("n"), F.min(owner).alias("keeper")).filter("n > 1")
        losers = (drawn.join(shared, "drawn").filter(F.col("part") != F.col("keeper.part")).select("part")
                  .union(drawn.join(parts.select(part_id(F.col("part")).alias("drawn")), "drawn", "left_semi")
                         .select("part")).distinct())
        losers = stored(losers.withColumn("lost", F.lit(1)), "clashing-parts")
        if losers.isEmpty():
            return parts.filter("attempt > 0").select(part_id(F.col("part")).alias("id"), "attempt")
        parts = stored(parts.join(losers, "part", "left").select(
            "part", (F.col("attempt") + F.coalesce("lost", F.lit(0))).alias("attempt")), "private-parts")


def replace_private_data(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """``docs`` with every detected entity in ``text`` replaced by its surrogate.

    All rows and columns stay, in their order and under their names; texts
    without an entity, and null texts, are unchanged. Equal texts stay equal.
    The same secret gives the same surrogates in a later run, except for the
    few that had to be drawn again. Keep it out of the published data. A
    name counts from a title on; its family name is then replaced wherever
    the same text repeats it without one.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    body = F.col(f"`{text}`")
    clashes = stored(clashing_parts(docs, text, secret), "private-clashes")

    def rewritten(text_column: Column, attempts: Column | None) -> Column:
        def replaced(found: Column) -> Column:
            pieces = F.zip_with(gaps(text_column, ENTITY), found, lambda gap, entity: F.concat(
                gap, F.when(entity.isNotNull(), render(entity, attempts, secret)).otherwise("")))
            return rename_later_mentions(F.array_join(pieces, ""), found, attempts, secret)

        return F.when(text_column.rlike(HINT), bound(matches(text_column, ENTITY), replaced)).otherwise(text_column)

    if clashes.isEmpty():
        return docs.select(*[rewritten(body, None).alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])
    text_id = F.sha2(body, 256)
    mentions = (docs.select(text_id.alias("text_id"), F.explode(F.array_distinct(entities(body))).alias("entity"))
                .select("text_id", F.explode(entity_parts(F.col("entity"))).alias("part"))
                .select("text_id", part_id(F.col("part")).alias("id")).distinct())
    redrawn = stored(mentions.join(clashes, "id").groupBy("text_id").agg(
        F.map_from_entries(F.collect_list(F.struct("id", "attempt"))).alias("attempts")), "private-redrawn")
    row = docs.select(F.struct(*columns).alias("row"), text_id.alias("text_id"))
    joined = row.join(redrawn, "text_id", "left")
    body = F.col("row")[text]
    none = F.create_map().cast("map<string,int>")
    return joined.select(*[rewritten(body, F.coalesce("attempts", none)).alias(c) if c == text
                           else F.col("row")[c].alias(c) for c in docs.columns])


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table with personal data replaced; other texts are unchanged."""
    return replace_private_data(spark.read.parquet(f"{sf_dir}/documents.parquet"), secret="corpus-release")
