"""Replace personal data by surrogates of the same type and format.

E-mail addresses, phone, card and social security numbers, network addresses
and names after a title are found by patterns. Each is replaced by a value
derived from a secret key, so one person keeps one surrogate in all documents.
A surrogate has the original's separators, letter case and length; names keep
gender and script. Each word of a name has a surrogate of its own, which also
replaces the word where the same document repeats it without a title.

Two originals must never share a surrogate, and no surrogate may be someone
else's original. Both are checked over the distinct entities of all documents;
entities that clash are derived again with a higher attempt number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhouse.llm.tables import stored

WOMEN, MEN = r"Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа", r"Mr|Herr|Monsieur|Señor|Sr|Господин"
TITLE = rf"(?<!\p{{L}})(?:{WOMEN}|{MEN})\.? "
#: Capitalised words, with initials, double names and the particles of family names.
NAME_WORD = r"(?:\p{Lu}(?:\. ?|['’ ]))*+\p{Lu}[\p{L}\p{M}]++(?:-\p{Lu}[\p{L}\p{M}]++)*+"
PARTICLES = r"(?:(?:von|van|zu|de|del|der|den|di|du|la) ){0,3}"
NAME = f"{TITLE}{PARTICLES}{NAME_WORD}(?: {PARTICLES}{NAME_WORD})*+"
#: What is replaced in a name: words, halves of double names and initials, but not the O of O'Brien.
NAME_PART = r"\p{Lu}(?!['’])[\p{L}\p{M}]*+"

#: Country codes of phone numbers, and what may stand before a digit or the area code.
COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
DIGIT, TRUNK = r"(?:[ ./-]|\) ?| ?\()?[0-9]", r"(?: ?\(0\))?"
#: Countries whose numbers all have one length come first, so that a number that follows stays outside.
ABROAD = rf"(?:1|44){TRUNK}(?:{DIGIT}){{10}}|3[34]{TRUNK}(?:{DIGIT}){{9}}|{COUNTRY}{TRUNK}(?:{DIGIT}){{7,12}}"

#: One pattern per kind of entity. Look-behinds keep the scan linear on long runs of letters or digits.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "network": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])",
    "phone": r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "international": rf"(?<![0-9+])\+(?:{ABROAD})(?![0-9])",
    "plain phone": r"(?<![0-9A-Za-z])(?<![0-9][.,])[0-9]{10}(?![0-9A-Za-z]|[.,][0-9])",
    "social": r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
    "card": r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9A-Za-z])",
    "name": NAME,
}
ENTITY = "|".join(PATTERNS.values())

#: Name syllables by script; the last one shows the gender.
LATIN = ("ba", "co", "da", "fe", "ga", "li", "lo", "ma", "mi", "na", "ni", "ro", "sa", "ta", "ve", "vi")
CYRILLIC = ("ба", "во", "га", "да", "ди", "ка", "ла", "ли", "ма", "ми", "на", "ни", "ра", "ро", "са", "ти")
ENDINGS = {"latin": ("na", "nus"), "cyrillic": ("на", "нов")}
HEX = "0123456789abcdef"


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _own_digits(number: Column) -> Column:
    """Digits without the country code and the (0) that some write after it."""
    return _digits(F.regexp_replace(number, rf"^\+{COUNTRY}|\(0\)", ""))


def identity(entity: Column) -> Column:
    """What makes two spellings the same entity: case, separators and country codes don't count."""
    return (
        F.when(entity.contains("@"), F.lower(entity))
        .when(entity.rlike(r"\p{L}"), F.regexp_replace(entity, r"\.", ""))
        .when(entity.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$"), entity)
        .otherwise(_own_digits(entity))
    )


def _nibble(digest: Column, at: Column) -> Column:
    """A number from 0 to 15 out of a hexadecimal digest."""
    return F.instr(F.lit(HEX), F.substr(digest, F.pmod(at, F.lit(64)).cast("int") + 1, F.lit(1))) - 1


def _respelled(entity: Column, digest: Column) -> Column:
    """Each letter and digit replaced. Digits count from the right, up to the country code, which stays."""
    chars = F.split(entity, "")
    number = entity.rlike(r"^[^\p{L}]+$")
    skipped = F.length(_digits(entity)) - F.length(_own_digits(entity))

    def respell(skip: Column) -> Column:
        def spell(char: Column, at: Column) -> Column:
            ordinal = F.when(number, F.length(_digits(F.substr(entity, (at + 1).cast("int"))))).otherwise(at)
            own = _nibble(digest, ordinal)
            domain_end = at >= F.length(entity) - F.length(F.substring_index(entity, ".", -1))
            letter = F.substr(F.lit("bcdfghjklmnpqrst"), own + 1, F.lit(1))
            return (
                F.when(~number & domain_end, char)
                .when(char.rlike("[0-9]") & number & (F.length(_digits(entity)) - ordinal < skip), char)
                .when(char.rlike("[0-9]"), F.pmod(own + _nibble(digest, ordinal + 31), F.lit(10)).cast("string"))
                .when(char.rlike("[a-z]"), letter)
                .when(char.rlike("[A-Z]"), F.upper(letter))
                .otherwise(char)
            )

        return F.array_join(F.transform(chars, spell), "")

    return _let(skipped, respell)


def _renamed(entity: Column, digest: Column) -> Column:
    """Title kept, name built from syllables of its script with an ending of the title's gender."""
    syllables = lambda names: F.concat(*[F.get(F.array(*map(F.lit, names)), _nibble(digest, F.lit(k))) for k in range(4)])
    woman = entity.rlike(f"^(?:{WOMEN})")
    latin = F.concat(syllables(LATIN), F.when(woman, ENDINGS["latin"][0]).otherwise(ENDINGS["latin"][1]))
    cyrillic = F.concat(syllables(CYRILLIC), F.when(woman, ENDINGS["cyrillic"][0]).otherwise(ENDINGS["cyrillic"][1]))
    title = F.substring_index(entity, " ", 1)
    return F.concat(title, F.lit(" "), F.initcap(F.when(entity.rlike(r" \p{IsCyrillic}"), cyrillic).otherwise(latin)))


def surrogate(entity: Column, attempt: Column, key: str) -> Column:
    """The replacement of one entity; its identity depends on the original's identity, key and attempt alone."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), identity(entity), attempt.cast("string")), 256)
    address = lambda d: F.concat_ws(
        ".", *[(F.lit(first) + _nibble(d, F.lit(2 * k)) * 13 + _nibble(d, F.lit(2 * k + 1)) % 13).cast("string") for k, first in enumerate((1, 0, 0, 0))]
    )
    return _let(
        digest,
        lambda d: F.when(entity.rlike(r"^[^@]*\p{L}[^@]*$"), _renamed(entity, d))
        .when(entity.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$"), address(d))
        .otherwise(_respelled(entity, d)),
    )


def _matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>"))


def _name_parts(name: Column, title: Column) -> Column:
    """The words of a name without its title, each as an entity of its own after ``title``."""
    return F.transform(F.regexp_extract_all(name, F.lit(NAME_PART), F.lit(0)), lambda word: F.concat(title, F.lit(" "), word))


def _people(text: Column) -> Column:
    """The words of all names after titles, as ``Mrs`` or ``Mr`` and the word."""
    title = lambda name: F.when(name.rlike(f"^(?:{WOMEN})"), "Mrs").otherwise("Mr")
    return F.array_distinct(F.flatten(F.transform(_matches(text, NAME), lambda n: _name_parts(F.regexp_replace(n, f"^{TITLE}", ""), title(n)))))


def _with_people(people: Column) -> Column:
    """Pattern of all entities and of the words of ``people`` without a title, also before an s."""
    words = F.transform(F.filter(people, lambda p: p.rlike(r" \p{L}.")), lambda p: F.substring_index(p, " ", -1))
    return F.concat(F.lit(rf"{ENTITY}|(?<!\p{{L}})(?:"), F.array_join(words, "|"), F.lit(r")(?=s?(?![\p{L}\p{M}]))"))


def _parted(entity: Column, people: Column) -> Column:
    """An entity as ``heading``, the ``parts`` to replace and the ``gaps`` around them."""
    heading = F.regexp_extract(entity, f"^{TITLE}", 0)
    name = F.substr(entity, F.length(heading) + 1)
    known = F.get(F.filter(people, lambda p: F.substring_index(p, " ", -1) == entity), F.lit(0))
    title = F.when(heading == "", F.substring_index(known, " ", 1)).when(heading.rlike(f"^(?:{WOMEN})"), "Mrs").otherwise("Mr")
    struct = lambda heading, gaps, parts: F.struct(heading.alias("heading"), gaps.alias("gaps"), parts.alias("parts"))
    return F.when(
        entity.rlike(r"^[^@]*\p{L}[^@]*$"), struct(heading, F.split(name, NAME_PART, -1), _name_parts(name, title))
    ).otherwise(struct(F.lit(""), F.array(F.lit("")), F.array(entity)))


def entities(docs: DataFrame) -> DataFrame:
    """``doc_id``, the whole ``row``, its ``people`` and the entities ``found`` in its text, in order."""
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row"), _people(F.col("text")).alias("people"))
    text, people = F.col("row.text"), F.col("people")
    repeated = F.regexp_extract_all(text, _with_people(people), F.lit(0))
    written = rows.select("doc_id", "row", "people", F.when(F.size(people) > 0, repeated).otherwise(_matches(text, ENTITY)).alias("written"))
    return written.select("doc_id", "row", "people", F.transform("written", lambda entity: _parted(entity, people)).alias("found"))


def _woven(gaps: Column, new: Column) -> Column:
    return F.array_join(F.zip_with(gaps, new, lambda gap, put: F.concat(gap, F.coalesce(put, F.lit("")))), "")


def repeated_attempts(found: DataFrame, key: str) -> DataFrame:
    """Entities that need another attempt: ``identity`` and ``attempt``, above 0.

    ``found`` holds the distinct identities. Of several that share a surrogate
    the smallest keeps it. Rounds go on until no clash is left; each derives
    only the clashing entities anew.
    """
    tried = found.select("identity", F.lit(0).alias("attempt"))
    while True:
        made = tried.withColumn("made", _let(surrogate(F.col("identity"), F.col("attempt"), key), identity))
        holders = made.groupBy("made").agg(F.min("identity").alias("holder"), F.count("*").alias("n"))
        shared = made.join(holders.where("n > 1"), "made").where("identity != holder").select("identity")
        taken = made.join(found.select(F.col("identity").alias("made")), "made", "left_semi").select("identity")
        clashing = stored(shared.union(taken).distinct(), "surrogate-clashes")
        if clashing.isEmpty():
            return tried.where("attempt > 0")
        again = tried.join(clashing.withColumn("clash", F.lit(1)), "identity", "left")
        tried = stored(again.select("identity", (F.col("attempt") + F.coalesce("clash", F.lit(0))).alias("attempt")), "surrogates")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_replaced``, the entities replaced.

    Needs ``doc_id`` and ``text``; all other columns stay as they are, except
    that ``n_replaced`` replaces a column of that name. Null texts stay null.
    Keep ``key`` secret: who knows it can test guesses.
    """
    parts = entities(docs.select("doc_id", "text")).where(F.size("found") > 0).select("doc_id", F.flatten("found.parts").alias("parts"))
    mentions = stored(parts.select("doc_id", F.explode(F.array_distinct(F.transform("parts", identity))).alias("identity")), "entities")
    again = repeated_attempts(mentions.select("identity").distinct(), key)
    by_doc = mentions.join(again, "identity").groupBy("doc_id")
    attempts = stored(by_doc.agg(F.map_from_entries(F.collect_list(F.struct("identity", "attempt"))).alias("attempts")), "attempts")

    joined = entities(docs).join(attempts, "doc_id", "left")
    attempt = lambda entity: F.coalesce(F.get(F.filter(F.map_entries("attempts"), lambda e: e["key"] == identity(entity)), F.lit(0))["value"], F.lit(0))

    def new(part: Column) -> Column:
        """The surrogate without the title; an initial stays an initial."""
        made = F.regexp_replace(surrogate(part, attempt(part), key), "^Mrs? ", "")
        return F.left(made, F.when(part.rlike("^Mrs? .$"), 1).otherwise(2**31 - 1))

    replaced = F.transform("found", lambda e: F.concat(e["heading"], _woven(e["gaps"], F.transform(e["parts"], new))))
    gaps = F.when(F.size("people") > 0, F.split("row.text", _with_people(F.col("people")), -1)).otherwise(F.split("row.text", ENTITY, -1))
    text = F.when(F.size("found") > 0, _woven(gaps, replaced)).otherwise(F.col("row.text"))
    columns = [text.alias("text") if c == "text" else F.col(f"row.{c}").alias(c) for c in docs.columns if c != "n_replaced"]
    return joined.select(*columns, F.size("found").alias("n_replaced"))
