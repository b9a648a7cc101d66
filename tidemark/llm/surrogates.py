"""Personal data replaced by surrogates of the same kind.

Detected entities get replacements derived from a secret key: digits stay digits and letters stay
letters of their script in the format found, names keep their script and the gender that their title tells.
The same entity gets the same surrogate everywhere, so references stay intact: given and family names have
surrogates of their own, and a name found by its title or by a common given name is also replaced where it stands
alone. Surrogates are checked against
each other and against all entities found, and drawn again until they are distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import stage

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: Four octets, unless they are the number of a version or a section.
ADDRESS = rf"(?=\d)(?<![\d.vV])(?<!(?i:version|release|build|section)[ :]{{1,2}})(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d)"
#: Digits in a row or in the groups printed on cards, of which the first is no year; the check digit has to fit too.
CARD = r"(?<![\p{L}\d])(?:\d{13,19}|(?!19|20)\d{4}(?:(?: \d{4}){3}(?: \d{3})?|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{5}))(?![\p{L}\d])"
PHONE = r"(?=[\d+(])(?<![\d+(])(?<!\d{4}-\d{2}-)(?!(?:(?:19|20)\d\d[ .-]){2}(?:19|20)\d\d(?!\d))(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]\d{3,4}(?!\d)"
SOCIAL = r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)"
ACCOUNT = r"(?<![\p{L}\d])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\d])"
WOMAN, MAN = r"(?:Mrs|Ms|Miss|Frau|Mme|Sra)\.?", r"(?:Mr|Herr|Sr)\.?"
TITLES = rf"(?:(?:{WOMAN}|{MAN}|(?:Dr|Prof|Mx)\.?) ){{1,2}}"
#: Common given names, by which people are found who have no title.
GIVEN_WOMEN = (
    "Alice Amanda Amy Andrea Angela Anna Anne Barbara Carmen Caroline Catherine Christine Claudia Deborah Diana Elena Elizabeth "
    "Emily Emma Eva Hannah Isabel Jane Jennifer Jessica Joan Julia Julie Karen Katharina Laura Linda Lisa Lucia Margaret Maria Marie "
    "Mary Michelle Monika Nancy Nicole Patricia Petra Rachel Rebecca Sandra Sarah Sophie Stephanie Susan Sylvia Teresa Ursula"
).split()
GIVEN_MEN = (
    "Alexander Andreas Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher Daniel David Dennis Edward Eric Fernando "
    "Francisco François Frank George Gerald Gregory Hans Heinrich Henry Jacques James Jason Javier Jeffrey John Jonathan Joseph José "
    "Juan Jürgen Kenneth Kevin Klaus Luis Manuel Martin Matthew Michael Miguel Nicholas Patrick Paul Pedro Peter Philippe Pierre "
    "Richard Robert Ronald Stefan Stephen Steven Thomas Timothy William Wolfgang"
).split()
GIVEN = f"(?=[A-Z])(?:{'|'.join(GIVEN_WOMEN + GIVEN_MEN)})"
#: A name in any of the forms Smith, SMITH, McDonald, O'Neil and Jean-Luc.
NAME = r"\p{Lu}(?:\p{L}+|(?=['’-]\p{Lu}))(?:['’-]\p{Lu}\p{L}+)*"
PERSON = rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?:{TITLES}{NAME}(?:(?: \p{{Lu}}\.)? {NAME})?|{GIVEN}(?: \p{{Lu}}\.)? {NAME})(?!\p{{L}})"

#: Kinds in the order in which they are tried at a place.
KINDS = {
    "email": EMAIL, "account": ACCOUNT, "card": CARD, "address": ADDRESS, "social": SOCIAL, "phone": PHONE,
    "person": PERSON,
}
ENTITY = "|".join(KINDS.values())
#: A capitalised word, which may be one of the names found in its text.
WORD = rf"(?<![\p{{L}}\p{{N}}]){NAME}(?!\p{{L}})"
UNNAMED = "|".join(pattern for kind, pattern in KINDS.items() if kind != "person")
#: What every entity holds some of; most texts have none and are told apart quickly.
HINT = rf"[\p{{N}}@]|(?=[A-Z])(?:{TITLES}|{GIVEN} )"

LATIN, CYRILLIC, GREEK = "abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшэюя", "αβγδεζηθικλμνξοπρστυφχψω"
WOMEN = "Ada Clara Edith Flora Greta Helen Ida Julia Laura Marta Nora Olga Paula Rosa Sofia Vera".split()
MEN = "Adam Bruno Carl Emil Felix Georg Hugo Ivan Jonas Leo Max Oscar Paul Robert Simon Victor".split()
FAMILIES = "Abel Brand Costa Dorn Engel Falk Grant Hale Iles Jansen Keller Lind Moran Nolan Ortiz Price".split()

#: Names by kind, for the scripts other than Latin.
NAMES = {
    "woman": {"Cyrillic": "Алла Вера Дарья Зоя Инна Лидия Нина Ольга".split(), "Greek": "Άννα Δάφνη Ελένη Ζωή Ηρώ Μαρία Νίκη Σοφία".split()},
    "man": {"Cyrillic": "Антон Борис Глеб Егор Игорь Лев Олег Павел".split(), "Greek": "Άρης Γιώργος Ηλίας Θάνος Κώστας Νίκος Πέτρος Σπύρος".split()},
    "family": {"Cyrillic": "Бондарь Гончар Коваль Лысенко Мельник Руденко Ткач Шевчук".split(), "Greek": "Βλάχου Γεωργίου Δήμου Ιωάννου Μάρκου Νικολάου Παύλου Σταύρου".split()},
}


def _number(digest: Column, at: Column) -> Column:
    """A number from 0 to 255: two hex digits of the digest, which repeats after 64 of them."""
    return F.conv(F.substr(digest, at % 64 * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _pick(items: list[str] | str, number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, items)), number % len(items) + 1)


def _same_format(text: Column, digest: Column, kept: Column) -> Column:
    """``text`` with digits and letters drawn anew, each of its kind; the first ``kept`` characters stay."""
    def drawn(char: Column, i: Column) -> Column:
        number = _number(digest, i)
        return (
            F.when((i < kept) | ~char.rlike(r"[\p{L}\p{N}]"), char)
            .when(char.rlike(r"\p{N}"), (number % 10).cast("string"))
            .when(char.rlike(r"\p{IsCyrillic}"), _pick(CYRILLIC, number))
            .when(char.rlike(r"\p{IsGreek}"), _pick(GREEK, number))
            .when(char.rlike(r"\p{Lu}"), F.upper(_pick(LATIN, number)))
            .otherwise(_pick(LATIN, number))
        )

    return F.array_join(F.transform(F.split(text, ""), drawn), "")


def _name(names: list[str], digest: Column, draw: Column) -> Column:
    """A name of one more part with each draw so that names never run out."""
    parts = F.transform(F.sequence(F.lit(1), draw + 1), lambda i: _pick(names, _number(digest, i)))
    return F.array_join(parts, "-")


def _name_in_script(entity: Column, kind: str, names: list[str], digest: Column, draw: Column) -> Column:
    name = _name(names, digest, draw)
    for script, others in NAMES[kind].items():
        name = F.when(entity.rlike(rf"\p{{Is{script}}}"), _name(others, digest, draw)).otherwise(name)
    return F.when(entity == F.upper(entity), F.upper(name)).otherwise(name)


def _mail_name(name: Column, digest: Column, draw: Column) -> Column:
    """The part before the @, of one more letter with each draw so that short names never run out."""
    more = F.transform(F.sequence(F.lit(0), draw), lambda i: F.when(i > 0, _pick(LATIN, _number(digest, 64 - i % 64))).otherwise(""))
    return F.concat(_same_format(name, digest, F.lit(0)), F.array_join(more, ""))


def surrogate(entity: Column, kind: Column, draw: Column, key: str) -> Column:
    """The replacement of an entity at its ``draw``-th try."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, draw, F.lower(entity)), 512)
    title = F.regexp_extract(entity, f"^{TITLES}", 0)
    given = F.when(entity.rlike(f"^{WOMAN} "), _pick(WOMEN, _number(digest, F.lit(0)))).otherwise(
        _pick(MEN, _number(digest, F.lit(0)))
    )
    full = F.contains(F.regexp_replace(entity, f"^{TITLES}", ""), F.lit(" "))
    # Private addresses first; later draws also take reserved ones, which are fifteen times as many.
    network = F.when(draw == 0, "10").otherwise((_number(digest, F.lit(3)) % 15 + 240).cast("string"))
    octets = F.array_join(F.array(network, *[_number(digest, F.lit(i)).cast("string") for i in range(3)]), ".")
    return (
        F.when(kind == "person", F.concat(title, F.when(full, F.concat(given, F.lit(" "))).otherwise(""), _name(FAMILIES, digest, draw)))
        .when(kind == "family", _name_in_script(entity, "family", FAMILIES, digest, draw))
        .when(kind == "woman", _name_in_script(entity, "woman", WOMEN, digest, draw))
        .when(kind == "man", _name_in_script(entity, "man", MEN, digest, draw))
        .when(kind == "address", octets)
        .when(
            kind == "email",
            F.concat(_mail_name(F.substring_index(entity, "@", 1), digest, draw), F.lit("@mail.example.org")),
        )
        .when(kind == "phone", _same_format(entity, digest, F.length(F.regexp_extract(entity, r"^\+\d{1,3}(?!\d)", 0))))
        .when(kind == "account", _same_format(entity, digest, F.lit(2)))
        .otherwise(_same_format(entity, digest, F.lit(0)))
    )


def _kind(entity: Column) -> Column:
    kinds = F.lit(None).cast("string")
    for name, pattern in reversed(KINDS.items()):
        kinds = F.when(entity.rlike(f"^(?:{pattern})$"), name).otherwise(kinds)
    return kinds


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entity``, ``kind`` and ``surrogate`` for each distinct ``entity`` and ``kind``, which its form tells where
    there is none: names by themselves are of kind ``family``, ``woman`` or ``man``. No two entities that differ in more than
    case share one, and none is itself an entity. Only clashing ones are drawn again."""
    known = entities.select(F.lower("entity").alias("found")).distinct()
    kinds = entities if "kind" in entities.columns else entities.withColumn("kind", _kind(F.col("entity")))
    drawn = kinds.select("entity", "kind").distinct().withColumn("draw", F.lit(0))
    while True:
        drawn = stage(
            drawn.select("entity", "kind", "draw", surrogate(F.col("entity"), F.col("kind"), F.col("draw"), key).alias("surrogate")),
            "surrogates",
        )
        taken = F.lower("surrogate")
        first = F.min(F.lower("entity")).over(Window.partitionBy(taken))
        clashes = (
            drawn.withColumn("later", F.lower("entity") > first)
            .join(known, taken == F.col("found"), "left")
            .where(F.col("later") | F.col("found").isNotNull())
            .select("entity", "kind")
        )
        if clashes.isEmpty():
            return drawn.select("entity", "kind", "surrogate")
        again = clashes.withColumn("again", F.lit(1))
        drawn = drawn.join(again, ["entity", "kind"], "left").withColumn("draw", F.col("draw") + F.coalesce("again", F.lit(0)))


def _found(text: Column, places: Column) -> Column:
    """Entities among the ``places`` of a text with their kinds, and the names of the people in it."""
    def names(person: Column) -> Column:
        parts = F.filter(F.split(F.regexp_replace(person, f"^{TITLES}", ""), " "), lambda part: ~part.endswith("."))
        family = F.struct(F.element_at(parts, -1).alias("entity"), F.lit("family").alias("kind"))
        is_woman = person.rlike(f"^{WOMAN} ") | (~person.rlike(f"^{MAN} ") & F.initcap(parts[0]).isin(GIVEN_WOMEN))
        given = F.struct(parts[0].alias("entity"), F.when(is_woman, "woman").otherwise("man").alias("kind"))
        return F.when(F.size(parts) > 1, F.array(given, family)).otherwise(F.array(family))

    unnamed = F.transform(
        F.filter(places, lambda e: ~e.rlike(f"^{WORD}$") & (~e.rlike(f"^{CARD}$") | F.call_function("luhn_check", F.regexp_replace(e, "[ -]", "")))),
        lambda e: F.struct(e.alias("entity"), F.coalesce(_kind(e), F.lit("other")).alias("kind")),
    )
    return F.concat(unnamed, F.flatten(F.transform(F.regexp_extract_all(text, F.lit(PERSON), F.lit(0)), names)))


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with the personal data of their ``text`` replaced, and ``n_entities``, the places replaced.

    All columns stay, but for one that is named ``n_entities`` already; ``n_chars``, where there is one, follows the new text. Rows without entities, null and
    empty texts among them, are passed on as they are. Repeated rows are each returned. ``key`` decides the
    surrogates: keep it secret, and keep it to get the same ones in a later run.
    """
    columns = [c for c in documents.columns if c != "n_entities"]
    rows = documents.select(F.struct(*columns).alias("row"))
    text = F.col("row.text")
    has_any = F.coalesce(text.rlike(HINT) & text.rlike(ENTITY), F.lit(False))
    # What has to be joined is only the rows with entities; the others never move.
    # Where people are named, each capitalised word is looked up among the names.
    named = text.rlike(PERSON)
    places = F.when(named, F.regexp_extract_all(text, F.lit(f"{UNNAMED}|{WORD}"), F.lit(0))).otherwise(
        F.regexp_extract_all(text, F.lit(UNNAMED), F.lit(0))
    )
    touched = stage(
        rows.where(has_any).select("row", F.sha2(text, 256).alias("hash"), _found(text, places).alias("found"), places.alias("places")),
        "entities",
    )
    each = touched.select("hash", F.explode("found").alias("one")).groupBy("hash", "one.entity").agg(F.min("one.kind").alias("kind"))
    pairs = each.join(distinct_surrogates(each.select("entity", "kind"), key), ["entity", "kind"])
    maps = pairs.groupBy("hash").agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("by_entity"))
    gaps = F.when(named, F.split(text, f"{UNNAMED}|{WORD}", -1)).otherwise(F.split(text, UNNAMED, -1))
    put = F.concat(F.transform("places", lambda e: F.coalesce(F.col("by_entity")[e], e)), F.array(F.lit("")))
    replaced = F.array_join(F.zip_with("gaps", put, lambda gap, new: F.concat(gap, new)), "")

    def begins(place: Column, i: Column) -> Column:
        """Whether a replaced entity begins at a place; a family name behind a given name belongs to it."""
        def is_name(e: Column) -> Column:
            return e.rlike(f"^{WORD}$") & F.col("by_entity")[e].isNotNull()

        follows = (i > 0) & F.col("gaps")[i].rlike(r"^ (?:\p{Lu}\. )?$") & is_name(place) & is_name(F.get("places", i - 1))
        return F.col("by_entity")[place].isNotNull() & ~F.coalesce(follows, F.lit(False))

    def output(df: DataFrame, text: Column, n_entities: Column) -> DataFrame:
        new = {"text": text} | ({"n_chars": F.length(text).cast("long")} if text is not None else {})
        kept = [new.get(c, F.col("row")[c]) if text is not None else F.col("row")[c] for c in columns]
        return df.select(*[c.alias(name) for c, name in zip(kept, columns)], n_entities.cast("int").alias("n_entities"))

    changed = touched.join(maps, "hash", "left").withColumn("gaps", gaps).withColumn("new_text", replaced)
    return output(rows.where(~has_any), None, F.lit(0)).unionByName(output(changed, F.col("new_text"), F.size(F.filter("places", begins))))
