"""Personal data in texts replaced by made-up values of the same kind.

Detected are e-mail and IP addresses, phone, social security, bank account and
payment card numbers, secrets such as access tokens, and persons named after a
title.  Once a document names a person so, their full name and surname are
replaced wherever else it has them, too.  A replacement is derived from the value
and a key, so a value gets the same one in every document.  It keeps the value's
format and script: letters stay letters of their alphabet, digits digits, card and
account numbers keep issuer or country and stay valid, and a person keeps title and
gender.  First and last names are replaced each on its own, so "Mrs. Ada Byron",
"Mrs. Byron" and "Ada Byron" still match, however many others share the surname.

Replacements are checked over all documents: two values never share one, and
none is a value that really occurs.  Those that clash are drawn again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import free_names, read_table
from tessera.operators.iterate import materialize

MALE_TITLES = ["Mr", "Sir", "Herr", "Señor", "Monsieur", "господин"]
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Señora", "Madame", "госпожа"]
OTHER_TITLES = ["Dr", "Doctor", "Prof", "Professor", "доктор", "профессор"]
TITLES = MALE_TITLES + FEMALE_TITLES + OTHER_TITLES

# A name may go on after a hyphen or apostrophe, but not with a possessive s.
_NAME = r"\p{Lu}(?:\p{Ll}+|(?='\p{Lu}))(?:['-](?!s(?!\p{L}))\p{Lu}?\p{Ll}+|\p{Lu}\p{Ll}+)*"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_LABEL = (r"(?:[Tt]oken|TOKEN|[Ss]ecret|SECRET|[Pp]assword|PASSWORD|[Aa]pi_?[Kk]ey|API_?KEY)"
          r"\s{0,3}[=:]\s{0,3}[\"']?")
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "ip": rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\d|\.\d)",
    "ipv6": r"(?<![\p{L}\p{N}:.])(?:(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}"
            r"|(?:[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4}){1,5}|[fF][eE]80)::(?:[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4}){0,4})?)"
            r"(?![\p{L}\p{N}:])",
    "account": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)"
             r"|(?<!\d)\+\d{1,3}(?:[ .-]?\d{2,4}){3,5}(?!\d)|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-])",
    "card": r"(?<!\d)[2-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,4}(?!\d)",
    "secret": _LABEL + r"[\p{L}\p{N}_+/-]{12,}"
              r"|(?<![\p{L}\p{N}])(?=[0-9]*[a-fA-F])(?=[a-fA-F]*[0-9])[0-9a-fA-F]{32,}(?![\p{L}\p{N}])",
    "person": rf"(?<!\p{{L}})(?:{'|'.join(TITLES)})\.?"
              rf" {_NAME}(?: {_NAME})?",
}
ANY_PATTERN = "|".join(PATTERNS.values())
# Texts without any of these can't match and are spared the search.
_HINTS = ["@", "oken", "TOKEN", "ecret", "SECRET", "assword", "PASSWORD", "pi_", "piK", "pik", "API",
          *TITLES]
# So often a value of a fixed format is drawn again before it may get longer.
PATIENCE = 8

# First names by alphabet and gender; syllables follow where these don't suffice.
FIRST_NAMES = {
    ("latin", "m"): ["Adam", "Bruno", "David", "Emil", "Felix", "Hugo", "Jonas", "Leo", "Martin",
                     "Noah", "Oscar", "Paul", "Simon", "Thomas", "Victor", "Walter"],
    ("latin", "f"): ["Alice", "Clara", "Diana", "Emma", "Flora", "Helena", "Irene", "Julia", "Laura",
                     "Maria", "Nora", "Olivia", "Paula", "Rosa", "Sofia", "Vera"],
    ("latin", "other"): ["Alex", "Charlie", "Jamie", "Kim", "Morgan", "Robin", "Sam", "Taylor"],
    ("cyrillic", "m"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Иван", "Максим", "Олег"],
    ("cyrillic", "f"): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"],
    ("cyrillic", "other"): ["Валя", "Женя", "Саша", "Слава"],
}
SURNAME, MALE_NAME, FEMALE_NAME, OTHER_NAME = NAMES = ["surname", "male name", "female name", "name"]
SYLLABLES = {
    "latin": ["ba", "den", "fer", "gal", "hol", "kin", "lor", "mar", "nel", "or", "per", "ros",
              "sel", "tan", "ver", "win"],
    "cyrillic": ["ба", "вер", "гор", "дан", "зор", "кал", "лев", "мар", "нов", "рос", "сел", "тар"],
}
ALPHABETS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789",
             "абвгдежзиклмнопрстуфхцчшщэюя", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЩЭЮЯ",
             "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ"]


def matches_in(text: str) -> Column:
    """All values that look like personal data, in reading order."""
    possible = F.col(text).rlike("[0-9]")
    for hint in _HINTS:
        possible = possible | F.contains(F.col(text), F.lit(hint))
    return F.when(possible, F.regexp_extract_all(text, F.lit(ANY_PATTERN), F.lit(0))).otherwise(
        F.array().cast("array<string>"))


def digest(key: str, *parts: Column) -> Column:
    """A keyed hash that tells nothing about its input without the key."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *[p.cast("string") for p in parts]), 256)


def pick(options: Sequence[str], seed: Column, salt: Column | int = 0) -> Column:
    place = F.pmod(F.xxhash64(seed, F.lit(salt) if isinstance(salt, int) else salt), F.lit(len(options)))
    return F.element_at(F.array(*map(F.lit, options)), (place + 1).cast("int"))


def reshape(value: Column, seed: Column) -> Column:
    """Every letter and digit of ``value`` replaced by one of its own alphabet."""

    def replaced(char: Column, i: Column) -> Column:
        def any_of(alphabet: str) -> Column:
            place = F.pmod(F.xxhash64(seed, i), F.lit(len(alphabet)))
            return F.substring(F.lit(alphabet), (place + 1).cast("int"), F.lit(1))

        out = F.when(char.rlike(r"\p{Lu}"), any_of(ALPHABETS[1])).when(
            char.rlike(r"\p{L}"), any_of(ALPHABETS[0])).otherwise(char)
        for alphabet in ALPHABETS:
            out = F.when(F.contains(F.lit(alphabet), char), any_of(alphabet)).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(value, ""), replaced), "")


def luhn_sum(digits: Column) -> Column:
    """The check sum of card numbers; a multiple of 10 for valid ones."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(F.floor(d.cast("int") / 5) + d.cast("int") * 2 % 10))
    return F.aggregate(places, F.lit(0).cast("long"), lambda total, d: total + d)


def account_sum(account: Column) -> Column:
    """The remainder by which bank account numbers are checked; 1 for valid ones."""
    bare = F.replace(account, F.lit(" "))
    signs = F.split(F.concat(F.substring(bare, F.lit(5), F.length(bare)), F.substring(bare, 1, 4)), "")
    # Letters count from 10 (A) on.
    numbers = F.transform(signs, lambda c: F.when(c.rlike("[0-9]"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55))
    return F.aggregate(numbers, F.lit(0), lambda rest, n: (rest * F.when(n < 10, 10).otherwise(100) + n) % 97)


def kind_of(value: Column) -> Column:
    """The kind of a match of ``ANY_PATTERN``; null for numbers that are no cards or accounts."""
    digits = F.regexp_replace(value, r"\D", "")
    return (F.when(F.contains(value, F.lit("@")), "email")
            .when(value.rlike(r"^\d+\.\d+\.\d+\.\d+$"), "ip")
            .when(value.rlike(r"^[0-9a-fA-F:]+$") & F.contains(value, F.lit(":")), "ipv6")
            .when(value.rlike(r"^[A-Z]{2}\d{2}[A-Z0-9 ]+$"), F.when(account_sum(value) == 1, "account"))
            .when(value.rlike(r"^\d{3}-\d{2}-\d{4}$"), "social")
            .when(value.rlike(r"^\+|^\(|^\d{3}-\d{3}-\d{4}$"), "phone")
            .when(value.rlike(r"^[\d -]+$"), F.when(luhn_sum(digits) % 10 == 0, "card"))
            .when(value.rlike(f"^(?:{'|'.join(TITLES)})\\.? "), "person")
            .otherwise("secret"))


def surrogate(kind: Column, value: Column, key: str, attempt: Column) -> Column:
    """The replacement of ``value``; another one for each ``attempt``."""
    seed = digest(key, kind, value, attempt)
    shaped = reshape(value, seed)
    code = F.regexp_extract(value, r"^\+\d+", 0)
    phone = F.concat(code, reshape(F.substring(value, F.length(code) + 1, F.length(value)), seed))
    # A secret gets the same replacement with and without a label before it.
    label = F.regexp_extract(value, "^" + _LABEL, 0)
    bare = F.substring(value, F.length(label) + 1, F.length(value))
    own = digest(key, F.lit("secret"), bare, attempt)
    hexes = F.substring(F.repeat(own, F.ceil(F.length(bare) / 64).cast("int")), F.lit(1), F.length(bare))
    secret = F.concat(label, F.when(~bare.rlike("^[0-9a-fA-F]+$"), reshape(bare, own))
                      .when(bare == F.lower(bare), hexes).otherwise(F.upper(hexes)))
    domain = F.regexp_extract(value, "@(.*)$", 1)
    # Short addresses may leave nothing free: later attempts get longer.
    longer = F.substring(F.translate(seed, "0123456789", "ghijklmnop"), F.lit(1), attempt)
    email = F.concat(reshape(F.substring_index(value, "@", 1), seed), longer, F.lit("@"),
                     reshape(F.regexp_extract(domain, r"^(.*)\.", 1), digest(key, F.lit("domain"), domain)),
                     F.regexp_extract(domain, r"(\.[^.]*)$", 1))
    ip = F.array_join(F.transform(F.split(value, r"\."), lambda part, i: (
        F.pmod(F.xxhash64(seed, i), F.lit(254)) + 1).cast("string")), ".")
    # A card keeps its first digit; the last one is set so that the sum is right.
    open_end = F.concat(F.substring(value, 1, 1), F.substring(shaped, F.lit(2), F.length(value) - 2))
    check = F.pmod(-luhn_sum(F.regexp_replace(F.concat(open_end, F.lit("0")), r"\D", "")), F.lit(10))
    card = F.concat(open_end, check.cast("string"))

    ipv6 = F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c == ":", c).otherwise(
        F.substring(seed, i + 1, F.lit(1)))), "")
    country, rest = F.substring(value, 1, 2), reshape(F.substring(value, F.lit(5), F.length(value)), seed)
    account = F.concat(country, F.lpad((98 - account_sum(F.concat(country, F.lit("00"), rest))).cast("string"), 2, "0"),
                       rest)
    # A format may have few values, all of them in use.
    more_digits = F.when(attempt > PATIENCE, reshape(F.repeat(F.lit("0"), attempt - PATIENCE), digest(key, seed)))

    def name(script: str) -> Column:
        syllables = [pick(SYLLABLES[script], seed, i) for i in (1, 2, 3, 4)]
        more = pick(SYLLABLES[script], seed, 5)
        surname = F.concat(F.initcap(syllables[0]), *syllables[1:], F.repeat(more, attempt))
        given = (F.when(kind == MALE_NAME, pick(FIRST_NAMES[script, "m"], seed))
                 .when(kind == FEMALE_NAME, pick(FIRST_NAMES[script, "f"], seed))
                 .otherwise(pick(FIRST_NAMES[script, "other"], seed)))
        longer = F.when(attempt > 0, F.concat(*syllables, F.repeat(more, attempt - 1))).otherwise("")
        return F.when(kind == SURNAME, surname).otherwise(F.concat(given, longer))

    fixed = (F.when(kind == "ip", ip).when(kind == "card", card).when(kind == "phone", phone)
             .when(kind == "account", account).when(kind == "ipv6", ipv6).when(kind == "social", shaped))
    return (F.when(kind == "email", email).when(fixed.isNotNull(), F.concat(fixed, F.coalesce(more_digits, F.lit(""))))
            .when(kind.isin(NAMES), F.when(value.rlike(r"\p{IsCyrillic}"), name("cyrillic"))
                  .otherwise(name("latin")))
            .otherwise(secret))


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """(value, kind, surrogate) for distinct ``value``s, free of clashes.

    Persons are put together from the surrogates of their names.  As no two
    names share one, neither do two persons.
    """
    known = materialize(values.select("value", kind_of(F.col("value")).alias("kind")).filter("kind is not null"))
    words = F.split("value", " ")
    title = F.regexp_replace(F.element_at(words, 1), r"\.", "")
    persons = known.filter("kind = 'person'").select(
        "value", "kind", F.element_at(words, 1).alias("title"), F.element_at(words, -1).alias("last"),
        F.when(F.size(words) > 2, F.element_at(words, 2)).alias("first"),
        F.when(title.isin(MALE_TITLES), MALE_NAME).when(title.isin(FEMALE_TITLES), FEMALE_NAME)
        .otherwise(OTHER_NAME).alias("first_kind"))
    names = (persons.select(F.col("last").alias("value"), F.lit(SURNAME).alias("kind"))
             .union(persons.select("first", "first_kind").filter("first is not null")).distinct())
    table = without_clashes(known.filter("kind <> 'person'").unionByName(names), key)
    lasts = table.filter(F.col("kind") == SURNAME).select(
        F.col("value").alias("last"), F.col("surrogate").alias("new_last"))
    firsts = table.filter(F.col("kind") != SURNAME).select(
        F.col("value").alias("first"), F.col("kind").alias("first_kind"), F.col("surrogate").alias("new_first"))
    made = persons.join(lasts, "last").join(firsts, ["first", "first_kind"], "left").select(
        "value", "kind", F.concat_ws(" ", "title", "new_first", "new_last").alias("surrogate"))
    return table.filter(~F.col("kind").isin(NAMES)).unionByName(made)


def without_clashes(known: DataFrame, key: str) -> DataFrame:
    """(value, kind, surrogate): no two rows share a surrogate, and none is a real value."""
    made = surrogate(F.col("kind"), F.col("value"), key, F.col("attempt"))
    table = materialize(known.withColumn("attempt", F.lit(0)).withColumn("surrogate", made))
    real = materialize(known.select(F.col("value").alias("surrogate"), F.lit(True).alias("real")).distinct())
    while True:
        same = Window.partitionBy("surrogate").orderBy("attempt", "value", "kind")
        marked = (table.withColumn("again", F.row_number().over(same) > 1)
                  .join(real, "surrogate", "left")
                  .withColumn("again", F.col("again") | F.coalesce("real", F.lit(False))))
        if marked.filter("again").isEmpty():
            return table.drop("attempt")
        table = materialize(
            marked.withColumn("attempt", F.col("attempt") + F.col("again").cast("int"))
            .withColumn("surrogate", F.when(F.col("again"), made).otherwise(F.col("surrogate")))
            .select("value", "kind", "attempt", "surrogate"))


def _mentions(value: Column, surrogate: Column) -> Column:
    """A person's full name and surname, as (name, new name)."""
    def cut(text: Column, name: Column) -> list[Column]:
        return [F.substring(text, F.instr(text, F.lit(" ")) + 1, F.length(text)).alias(name),
                F.substring_index(text, " ", -1).alias(name)]

    return F.array(*[F.struct(old, new) for old, new in zip(cut(value, "value"), cut(surrogate, "surrogate"))])


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``.

    ``key`` is secret: who has it can test guesses.  Texts without personal
    data, null and empty ones stay as they are.  Rows and other columns stay.
    """
    found = materialize(docs.select("doc_id", F.explode(F.array_distinct(matches_in("text"))).alias("value")))
    table = surrogate_table(found.select("value").distinct(), key)
    same = F.array(F.struct("value", "surrogate"))
    pairs = (found.join(table, "value")
             .withColumn("mentions", F.when(F.col("kind") == "person", _mentions(F.col("value"), F.col("surrogate")))
                         .otherwise(F.array().cast("array<struct<value: string, surrogate: string>>")))
             .select("doc_id", F.explode(F.array_distinct(F.concat(same, "mentions"))).alias("pair"),
                     F.array_contains("mentions", F.col("pair")).alias("is_name")).distinct())
    # One small map per document id; rows that share an id share the map.
    name = F.when(F.col("is_name"), F.struct((-F.length("pair.value")).alias("order"), F.col("pair.value").alias("name")))
    own_id, own_map, own_names = free_names(docs, "id", "map", "names")
    maps = (pairs.groupBy(F.col("doc_id").alias(own_id))
            .agg(F.map_from_entries(F.collect_set("pair")).alias(own_map),
                 F.array_join(F.array_sort(F.collect_set(name))["name"], "|").alias(own_names)))
    # Longer names come first, so that a full name is not taken for a surname.
    pattern = F.when(F.col(own_names) != "", F.concat(
        F.lit(ANY_PATTERN + r"|(?<![\p{L}\p{N}])(?:"), own_names, F.lit(r")(?![\p{L}\p{N}])"))).otherwise(ANY_PATTERN)
    matches = F.regexp_extract_all("text", pattern, F.lit(0))
    filled = F.zip_with(F.split("text", pattern, -1), matches, lambda text, value: F.concat(
        text, F.coalesce(F.col(own_map)[value], value, F.lit(""))))
    known = F.filter(matches, lambda value: F.map_contains_key(own_map, value))
    return (docs.drop("n_replaced").join(maps, F.col("doc_id").eqNullSafe(F.col(own_id)), "left")
            .withColumn("n_replaced", F.when(F.col(own_map).isNull(), 0).otherwise(F.size(known)))
            .withColumn("text", F.when(F.col(own_map).isNull(), F.col("text"))
                        .otherwise(F.array_join(filled, "")))
            .drop(own_id, own_map, own_names))


def documents_with_surrogates(spark: SparkSession, data_dir: str, key: str = "tessera") -> DataFrame:
    """All documents with personal data replaced."""
    return with_surrogates(read_table(spark, data_dir, "documents"), key)
