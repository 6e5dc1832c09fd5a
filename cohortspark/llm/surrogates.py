"""Replace personal data and secrets by invented values of the same kind.

Every distinct entity gets one surrogate, drawn from a keyed digest of its
canonical form: the same address, number or name is replaced alike wherever and
however it is written, and without the key the surrogate tells nothing about
it. Letters stay letters of their script and case, digits stay digits,
separators stay in place, and a name keeps the gender of its title.

Surrogates are checked against each other and against the corpus's own
entities. Those that collide are drawn again, so different entities stay
different.

A person is found by a title. The same person's name is then also replaced where
the text repeats it without one, whole or in part.
"""

from __future__ import annotations

import logging
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark.llm.common import DOCUMENT_COLUMNS, stored

LOG = logging.getLogger(__name__)

MALE_TITLES = "Mr|Herr|Monsieur|Sr|Señor|Господин"
FEMALE_TITLES = "Mrs|Ms|Frau|Madame|Sra|Señora|Госпожа"
#: What secrets are called, in any case.
SECRET_NAMES = "(?i:password|passwd|secret|token|api_key|apikey)"

#: Java patterns of the entities, in order of precedence where several match at one place.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "secret": rf"(?<={SECRET_NAMES}\s?[=:]\s?[\"']?)(?=[_/+.-]*[0-9A-Za-z])[\w/+.-]{{8,}}",
    "access_key": r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "national_id": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\w+-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
             r"|\(\d{3}\) ?\d{3}-\d{4}|\d{3}[-.]\d{3}[-.]\d{4})(?!\w)",
    "name": rf"(?<!\p{{L}})(?:{MALE_TITLES}|{FEMALE_TITLES})\.? \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",
}
ANY = "|".join(PATTERNS.values())
#: What every entity holds; texts without it are not searched further.
HINT = rf"[0-9@]|AKIA|{SECRET_NAMES}\s?[=:]|(?:{MALE_TITLES}|{FEMALE_TITLES})\.? \p{{Lu}}"
NUMBERS = ("national_id", "card", "phone")

#: Attempts after which surnames are drawn for each person, and get longer.
SHARED = 3

#: Given names by script and gender, for surrogates of titled names.
GIVEN_NAMES = {
    ("latin", "m"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leon Marco Nils Oscar Paul Robin Simon Thomas Victor",
    ("latin", "f"): "Anna Bella Clara Diana Emma Flora Greta Helena Irene Julia Karin Laura Maria Nora Olivia Paula Rosa Sofia Teresa Vera",
    ("cyrillic", "m"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Леонид Максим Никита Олег Павел Роман Семён Тимур",
    ("cyrillic", "f"): "Анна Вера Галина Дарья Елена Жанна Ирина Клара Лариса Мария Нина Ольга Полина Раиса София Татьяна",
    ("greek", "m"): "Αλέξανδρος Βασίλης Γιώργος Δημήτρης Ηλίας Κώστας Λεωνίδας Μιχάλης Νίκος Παύλος Στέφανος Χρήστος",
    ("greek", "f"): "Αγγελική Βασιλική Γεωργία Δήμητρα Ελένη Ζωή Ιωάννα Κατερίνα Μαρία Νίκη Σοφία Χριστίνα",
}
#: Sets of characters that replace each other.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
             "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ")
#: Capitals and small letters that replace a script's letters outside ALPHABETS. Scripts without a line get the last one.
OTHER_LETTERS = {
    r"\p{IsCyrillic}": ("АЕИОУЭЮЯ", "аеиоуыэюя"),
    r"\p{IsGreek}": ("ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ", "αβγδεζηθικλμνξοπρστυφχψω"),
    r"\p{IsArmenian}": ("ԱԲԳԴԵԶԷԹԺԻԼԽԾԿՀՁՂՃՄՅՆՇՈՉՊՋՌՍՎՏՐՑՓՔ", "աբգդեզէթժիլխծկհձղճմյնշոչպջռսվտրցփք"),
    r"\p{L}": ("AEIOU", "aeiou"),
}


def _joined(parts: Column) -> Column:
    return F.array_join(parts, "")


def _byte(digest: Column, place: Column) -> Column:
    """One byte, as a number, of a hexadecimal digest that is read around in a circle."""
    return F.conv(F.substr(digest, place * 2 % 256 + 1, F.lit(2)), 16, 10).cast("int")


def _reshaped(text: Column, digest: Column, kept: int = 0) -> Column:
    """``text`` with each character after the first ``kept`` drawn anew from its own alphabet."""
    def drawn(letter: Column, place: Column) -> Column:
        new = F.when(place < kept, letter)
        for alphabet in ALPHABETS:
            new = new.when(F.instr(F.lit(alphabet), letter) > 0,
                           F.substr(F.lit(alphabet), _byte(digest, place) % len(alphabet) + 1, F.lit(1)))
        for script, cases in OTHER_LETTERS.items():
            for case, alphabet in zip((r"\p{Lu}", r"\P{Lu}"), cases):
                new = new.when(letter.rlike(f"^(?={case}){script}$"),
                               F.substr(F.lit(alphabet), _byte(digest, place) % len(alphabet) + 1, F.lit(1)))
        return new.otherwise(letter)
    return _joined(F.transform(F.split(text, ""), drawn))


def _with_check_digit(number: Column) -> Column:
    """A card number whose last digit is set so that the number passes the usual checksum."""
    body = F.substr(number, F.lit(1), F.length(number) - 1)
    value = lambda d, i: F.when(i % 2 == 0, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int"))
    total = F.aggregate(F.transform(F.split(F.reverse(body), ""), value), F.lit(0), lambda a, b: a + b)
    return F.concat(body, ((10 - total % 10) % 10).cast("string"))


def _bare_name(canonical: Column) -> Column:
    """A name without the mark of its gender."""
    return F.regexp_replace(canonical, "^[fm]:", "")


def _surname(name: Column) -> Column:
    return F.substring_index(_bare_name(name), " ", -1)


def _compared(kind: Column, value: Column) -> Column:
    """What no surrogate may have in common with an entity: of names the surname in any case, else all of it."""
    return F.when(kind == "name", F.lower(_surname(value))).otherwise(value)


def _surrogate(kind: Column, canonical: Column, key: str, attempt: int) -> Column:
    """The canonical surrogate that a keyed digest of the entity gives at one attempt."""
    digest = lambda what: F.concat(*[F.sha2(F.concat_ws("\x00", F.lit(f"{key}/{attempt}/{i}"), kind, what), 512) for i in (0, 1)])
    own = digest(canonical)
    octet = lambda i: (_byte(own, F.lit(i)) % 254 + 1).cast("string")
    gender, surname = F.substring(canonical, 1, 1), _surname(canonical)
    given = F.lit(None)
    for (script, of), names in GIVEN_NAMES.items():
        names = names.split()
        given = F.when((gender == of) & (F.lit(True) if script == "latin" else canonical.rlike(rf"\p{{Is{script}}}")),
                       F.element_at(F.array(*map(F.lit, names)), _byte(own, F.lit(0)) % len(names) + 1)).otherwise(given)
    # Relatives share a surname, as long as there are enough of its length.
    family = (_reshaped(surname, digest(surname)) if attempt < SHARED else
              _reshaped(F.concat(surname, F.substr(surname, F.lit(2), F.lit(attempt - SHARED))), own))
    # Short addresses get longer when they run out.
    local = F.concat(F.substring_index(canonical, "@", 1), F.lit("banedokuli"[:max(0, attempt - SHARED + 1)]))
    return (F.when(kind == "email", F.concat(_reshaped(local, own), F.lit("@"),
                                             _reshaped(F.substring_index(F.substring_index(canonical, "@", -1), ".", 1),
                                                       digest(F.substring_index(canonical, "@", -1))), F.lit(".example")))
            # 240 and above are reserved, so the address is nobody's.
            .when(kind == "address", F.concat_ws(".", (_byte(own, F.lit(3)) % 15 + 240).cast("string"), octet(0), octet(1), octet(2)))
            .when((kind == "secret") & canonical.rlike("^[0-9a-f]{8,256}$"), F.substr(own, F.lit(1), F.length(canonical)))
            .when(kind == "access_key", _reshaped(canonical, own, 4))
            .when(kind == "card", _with_check_digit(_reshaped(canonical, own, 1)))
            .when(kind == "phone", _reshaped(canonical, own, 1))
            .when(kind == "name", F.when(canonical.contains(" "), F.concat_ws(" ", given, family)).otherwise(family))
            .otherwise(_reshaped(canonical, own)))


def _entities(mentions: DataFrame) -> DataFrame:
    """Kind and canonical form of each distinct mention."""
    m, kind = F.col("mention"), F.lit("secret")
    for name, pattern in reversed(PATTERNS.items()):
        if name != "secret":
            kind = F.when(m.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    gender = F.when(m.rlike(f"^(?:{FEMALE_TITLES})\\b"), "f").otherwise("m")
    canonical = (F.when(F.col("kind").isin(*NUMBERS), F.regexp_replace(m, "[^0-9]", ""))
                 .when(F.col("kind") == "email", F.lower(m))
                 .when(F.col("kind") == "name", F.concat(gender, F.lit(":"), F.regexp_replace(m, r"^\S+ ", "")))
                 .otherwise(m))
    return mentions.select("mention").distinct().withColumn("kind", kind).withColumn("canonical", canonical)


def assign_surrogates(entities: DataFrame, key: str, attempts: int = 50) -> DataFrame:
    """A surrogate for each distinct kind and canonical form, no two alike and none equal to an entity.

    No person gets a surname of the corpus's titled names, or their own given name.
    Each attempt keeps the first claimant of every free surrogate and draws again
    for the others. It fails if entities are left after ``attempts``.
    """
    kind, canonical, surrogate = F.col("kind"), F.col("canonical"), F.col("surrogate")
    left, done = entities.select("kind", "canonical").distinct(), None
    real = left.select("kind", _compared(kind, canonical).alias("compared")).distinct()
    own_word = (kind == "name") & F.arrays_overlap(F.split(_bare_name(canonical), " "), F.split(surrogate, " "))
    first = Window.partitionBy("kind", "surrogate").orderBy("canonical")
    for attempt in range(attempts):
        drawn = left.withColumn("surrogate", _surrogate(kind, canonical, key, attempt)).where(~own_word)
        free = drawn.withColumn("compared", _compared(kind, surrogate)).join(real, ["kind", "compared"], "left_anti").drop("compared")
        if done is not None:
            free = free.join(done.select("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
        won = stored(free.withColumn("place", F.row_number().over(first)).where("place = 1").drop("place"), "surrogates")
        done = won if done is None else done.unionByName(won)
        left = stored(left.join(won, ["kind", "canonical"], "left_anti"), "unassigned")
        if left.isEmpty():
            return done
    raise ValueError(f"no free surrogates after {attempts} attempts")


def _written(mention: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the form of one mention: its separators, or its title."""
    digits_before = lambda place: F.length(F.regexp_replace(F.substr(mention, F.lit(1), place + 1), "[^0-9]", ""))
    numbered = _joined(F.transform(F.split(mention, ""), lambda c, i: F.when(
        c.rlike("[0-9]"), F.substr(surrogate, digits_before(i), F.lit(1))).otherwise(c)))
    return (F.when(kind.isin(*NUMBERS), numbered)
            .when(kind == "name", F.concat(F.regexp_extract(mention, r"^\S+ ", 0), surrogate)).otherwise(surrogate))


def _untitled(names: DataFrame) -> DataFrame:
    """Names as a text repeats them without a title: whole, and each word of three letters or more.

    ``names`` has the row key, the titled mention and what is written instead.
    """
    old, new = (F.split(F.regexp_replace(c, r"^\S+ ", ""), " ") for c in ("mention", "written"))
    whole = F.struct(F.array_join(old, " ").alias("mention"), F.array_join(new, " ").alias("written"))
    words = F.filter(F.arrays_zip(old.alias("mention"), new.alias("written")), lambda w: F.length(w["mention"]) > 2)
    return names.select(*ROW, F.inline(F.array_append(words, whole)))


#: Rows are told apart by doc_id and text, so that rows without an id do not share what is replaced in them.
ROW = ["_doc", "_text", "_text2"]


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """The documents, with their own columns, in which every entity is replaced by its surrogate.

    Texts without entities come back unchanged and are not shuffled; n_chars
    follows the new text. Null texts stay null, empty ones empty. Rows that share
    a doc_id, or have none, are each replaced by what their own text holds; an
    empty table gives no rows; columns other than those of documents are dropped.
    """
    text = F.col("text")
    found = F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    searched = docs.select(*DOCUMENT_COLUMNS)
    row = [F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_text"), F.xxhash64(F.lit(1), "text").alias("_text2")]
    mentions = stored(searched.select(*row, F.explode(F.array_distinct(found)).alias("mention")), "mentions")
    entities = stored(_entities(mentions), "entities")
    written = (entities.join(assign_surrogates(entities, key), ["kind", "canonical"])
               .select("mention", "kind", _written(F.col("mention"), F.col("kind"), F.col("surrogate")).alias("written")))
    titled = mentions.distinct().join(written, "mention")
    untitled = _untitled(titled.where("kind = 'name'")).withColumn("kind", F.lit("untitled"))
    # Relatives can have different surrogates for one surname; a text then takes the first for all mentions without title.
    every = titled.unionByName(untitled).groupBy(*ROW, "mention").agg(F.min("kind").alias("kind"), F.min("written").alias("written"))
    repeated = F.array_sort(F.collect_list(F.when(F.col("kind") == "untitled", F.struct(-F.length("mention"), "mention"))))["mention"]
    by_row = every.groupBy(*ROW).agg(F.map_from_entries(F.collect_list(F.struct("mention", "written"))).alias("_new"),
                                     F.array_join(repeated, "|").alias("_names")).select(*[F.col(c).alias(f"{c}_of") for c in ROW], "_new", "_names")

    touched = F.coalesce(F.size(found) > 0, F.lit(False))
    pattern = F.when(F.col("_names") == "", ANY).otherwise(
        F.concat(F.lit(ANY + r"|(?<![\p{L}\d_])(?:"), F.col("_names"), F.lit(r")(?![\p{L}\d_])")))
    new = F.zip_with(F.split(text, F.col("_pattern"), -1), F.regexp_extract_all(text, F.col("_pattern"), F.lit(0)),
                     lambda kept, old: F.concat(kept, F.coalesce(F.col("_new")[old], old, F.lit(""))))
    same = [F.col(c).eqNullSafe(F.col(f"{c}_of")) for c in ROW]
    replaced = (searched.where(touched).select(*DOCUMENT_COLUMNS, *row).join(by_row, same).withColumn("_pattern", pattern)
                .withColumn("text", _joined(new)).withColumn("n_chars", F.length("text").cast("long")))
    return searched.where(~touched).unionByName(replaced.select(*DOCUMENT_COLUMNS))


def surrogate_key(spark: SparkSession) -> str:
    """The session's ``cohortspark.surrogate.key``, or a random key for this run if none is set.

    Surrogates agree between runs only if the key is set; keep it secret.
    """
    key = spark.conf.get("cohortspark.surrogate.key", None)
    if not key:
        LOG.warning("cohortspark.surrogate.key is not set: surrogates get a random key and will differ in the next run")
    return key or secrets.token_hex(32)
