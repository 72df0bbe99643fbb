"""Replace personal data by surrogates, in Spark expressions alone.

Entities are e-mail and IP addresses, phone, card, bank account and social security
numbers, access tokens, and names after a title or an introduction.  Card and account
numbers count only with a right check digit, and get a surrogate that has one too.  A
surrogate keeps the type, the format and the script: each
digit becomes another digit, each vowel another vowel, each consonant another
consonant of the same alphabet and case.  The title in front of a name and the
last letter of each of its words stay, and with them its gender.  Each word of a
name is an entity of its own, and in a document that has it after a title it is
replaced wherever it stands, so "Mrs. Anna Smith", "Mrs. Smith" and "Smith" still
belong together.  The change depends on a secret key and the entity alone, so an
entity has one surrogate wherever it stands.  Surrogates are checked against each
other and against all entities of the corpus; one that is taken is drawn again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import durable, stored

GAP = r"(?:[ .\-/\x{A0}\x{202F}\x{2011}]| - )?"  # may stand between two digits of a phone number
DIGIT = rf"(?! (?:\d{{1,3}}\.){{3}}\d){GAP}\d"  # an address after a space is no part of the number
ALONE, ENDED = r"(?<![\w+])(?<!\d[.,:/\-])", r"(?![\w&&[^xX]])"  # an extension may follow after an x
AFTER_COUNTRY = rf"(?:{GAP}\(0\))?"
# International numbers.  Where a country's numbers have one length, it ends them; others have 8 to 15 digits.
ABROAD = "|".join([
    r"[17](?:[ .\-/()\x{A0}\x{202F}\x{2011}]{0,3}\d){10}(?!\d)",
    rf"(?:44|52|9[01]){AFTER_COUNTRY}(?:{DIGIT}){{10}}(?!\d)",
    rf"(?:27|3[134]|4[18]|61|351|380|420){AFTER_COUNTRY}(?:{DIGIT}){{9}}(?!\d)",
    rf"(?=(?:[^\d\p{{L}}]{{0,3}}\d){{8}})\d{{1,3}}(?:{GAP}\(\d{{1,5}}\)(?:{DIGIT}){{4,9}}"
    rf"|(?:{DIGIT}){{5,12}})(?!\d)",
])
# National numbers: with an area code in brackets, with a leading 0, or in the usual groups of 9 to 11 digits.
AT_HOME = "|".join([
    rf"\(\d{{3}}\){GAP}\d{{3}}{GAP}\d{{4}}{ENDED}",
    rf"\(\d{{2,5}}\)(?:{DIGIT}){{6,9}}{ENDED}",
    rf"(?!\d\d[.\-/]\d\d?[.\-/]\d{{4}}\b)0[1-9](?:(?:{GAP}\d\d){{4}}|(?:{DIGIT}){{7,10}}){ENDED}",
    rf"(?:[18]{GAP})?(?:\(\d{{3}}\){GAP}|\d{{3}}[ .\-])\d{{3}}[ .\-](?:\d{{4}}|\d\d[ .\-]\d\d){ENDED}",
    rf"[2-9]\d{{9}}{ENDED}",
    rf"1[3-9]\d[ \-]?\d{{4}}[ \-]?\d{{4}}{ENDED}",
    rf"[1-9]\d[ \-]\d{{4,5}}-\d{{4}}{ENDED}",
    rf"[6-9]\d\d[ \-](?:\d{{3}}[ \-]\d{{3}}|\d\d[ \-]\d\d[ \-]\d\d){ENDED}",
])
HEX = "[0-9a-fA-F]{1,4}+"
OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
# In order of precedence; each must match without groups.
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+\-]+@[\p{L}\p{N}\-]+(?:\.[\p{L}\p{N}\-]+)+",
    "token": r"\b(?=[a-fA-F]*[0-9])(?=[0-9]*[a-fA-F])[0-9a-fA-F]{32,64}\b",
    "ipv6": rf"(?<![\w:.])(?={HEX}:)(?:(?:{HEX}:){{7}}{HEX}|(?:{HEX}:){{1,6}}(?::{HEX}){{1,6}})(?![\w:])",
    "account": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"\b(?:\d{4}[ \-]\d{4}[ \-]\d{4}[ \-]\d{4}|\d{4}[ \-]\d{6}[ \-]\d{4,5}|\d{13,19})\b",
    "security": r"(?=\d)(?<![\d\-])\d{3}-\d{2}-\d{4}(?![\d\-])",
    "phone": rf"\+(?:{ABROAD})|(?=[\d(]){ALONE}(?:{AT_HOME})",
    # Not the number of a version or part of a longer one.
    "ip": rf"(?=\d)(?<![\w.])(?<!(?:[Vv]ersion|[Rr]elease|[Bb]uild) )(?:{OCTET}\.){{3}}{OCTET}(?![\w]|\.\d)",
}
ENTITY = "|".join(PATTERNS.values())
TITLE = (r"(?:Mrs?|Ms|Mx|Miss|Dr|Prof|Professor|Doctor|Doktor|Sir|Herrn?|Frau|Señor(?:a|ita)?|Sra?|Srta|Monsieur|Madame"
         r"|Mademoiselle|Mme|Mlle|Господин|Госпожа)\.?\s+")
INTRODUCTION = (r"(?:[Mm]y name is|[Mm]ein Name ist|[Ii]ch heiße|[Jj]e m['’]appelle|[Mm]on nom est|[Mm]e llamo|[Mm]i nombre es"
                r"|[Мм]еня зовут)\s+")
NAME_WORD = r"\p{Lu}[\p{L}\p{M}]+"
_ONE_NAME = (r"(?:\p{Lu}\.\s*|(?:von|van|der|den|de|del|della|di|da|dos|du|la|le|zu|al|el|bin)\s+|[dl\p{Lu}]['’])*"
             rf"{NAME_WORD}(?:['’\-]{NAME_WORD})*")
# Up to three names after titles or an introduction; the first group is the names.
TITLED = rf"(?=[\p{{Lu}}mijм])(?<![\p{{L}}\p{{M}}])(?:{INTRODUCTION}(?:{TITLE})*|(?:{TITLE})+)({_ONE_NAME}(?: {_ONE_NAME}){{0,2}})"
COUNTRY = r"^\+\d{1,3}(?=\D)"
# Characters that stand in for each other.
CLASSES = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "áéíóúäöüàèùâêîôû",
           "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ"]


def _substitute(text: Column, digest: Column, classes: list[str]) -> Column:
    """Move every character within its class by a step that its place in ``digest`` decides."""
    def other(character: Column, place: Column) -> Column:
        value = F.conv(F.substring(digest, place % 31 * 2 + 1, F.lit(2)), 16, 10).cast("int")
        changed = character
        for members in classes:
            at = F.instr(F.lit(members), character)
            moved = F.substring(F.lit(members), (at + value % (len(members) - 1)) % len(members) + 1, F.lit(1))
            changed = F.when(at > 0, moved).otherwise(changed)
        return changed

    return F.array_join(F.transform(F.split(text, ""), other), "")


def _like(entity: Column, kind: str) -> Column:
    return entity.rlike(f"^(?:{PATTERNS[kind]})$")


def _account_remainder(account: Column) -> Column:
    """A bank account number modulo 97, which is 1 if its check digits are right."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4)), "")
    return F.aggregate(moved, F.lit(0), lambda sum_, c: F.when(
        c.rlike("[A-Z]"), (sum_ * 100 + F.ascii(c) - 55) % 97).otherwise((sum_ * 10 + F.try_to_number(c, F.lit("9")).cast("int")) % 97))


def _is_personal(entity: Column) -> Column:
    """Whether the check digits are right where a plain number could also be anything else."""
    return F.when(entity.rlike(r"^\d{13,19}$"), F.call_function("luhn_check", entity)).when(
        _like(entity, "account"), _account_remainder(entity) == 1).otherwise(True)


def _checked_card(card: Column) -> Column:
    """A card number whose last digit is replaced by the right check digit."""
    body = F.regexp_replace(card, ".$", "")
    options = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda digit: F.concat(body, digit.cast("string")))
    return F.get(F.filter(options, lambda x: F.call_function("luhn_check", F.translate(x, " -", ""))), F.lit(0))


def _checked_account(account: Column) -> Column:
    """A bank account number with the right check digits."""
    country, rest = F.substring(account, 1, 2), F.substring(account, F.lit(5), F.length(account))
    check = 98 - _account_remainder(F.concat(country, F.lit("00"), rest))
    return F.concat(country, F.lpad(check.cast("string"), 2, "0"), rest)


def surrogate(entity: Column, key: str, attempt: Column) -> Column:
    """The replacement for an entity; each ``attempt`` draws another one.

    From the fourth on, names and addresses grow by a syllable each time, so that
    short ones never run out.
    """
    digest = F.sha2(F.concat_ws("\n", F.lit(key), attempt.cast("string"), entity).cast("binary"), 256)
    longer = F.repeat(F.when(entity.rlike(r"\p{IsCyrillic}"), "ба").otherwise("ba"), F.greatest(attempt - 3, F.lit(0)))

    octets = [(F.conv(F.substring(digest, 2 * i + 1, 2), 16, 10).cast("int") % 254 + 1).cast("string") for i in range(4)]
    address = F.concat(longer, F.regexp_replace(entity, r"\.[^.]*$", ""))
    inner = F.concat(F.regexp_replace(entity, r".$", ""), longer)
    country = F.regexp_extract(entity, COUNTRY, 0)
    own = F.substring(entity, F.lit(3), F.length(entity))
    return (F.when(_like(entity, "email"), F.concat(_substitute(address, digest, CLASSES), F.lit(".example")))
            .when(_like(entity, "token") | _like(entity, "ipv6"), _substitute(entity, digest, ["0123456789", "abcdef", "ABCDEF"]))
            .when(_like(entity, "ip"), F.concat_ws(".", *octets))
            .when(_like(entity, "account"), _checked_account(F.concat(F.substring(entity, 1, 2), _substitute(
                own, digest, ["0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]))))
            .when(_like(entity, "card"), _checked_card(_substitute(entity, digest, CLASSES[:1])))
            .when(entity.rlike(f"^{NAME_WORD}$"), F.concat(_substitute(inner, digest, CLASSES), F.regexp_extract(entity, r".$", 0)))
            .otherwise(F.concat(country, _substitute(F.regexp_replace(entity, COUNTRY, ""), digest, CLASSES[:1]))))


def entity_pattern(text: Column) -> Column:
    """What to replace in ``text``: entities of all kinds, and each word of the names that it has after a title."""
    names = F.regexp_extract_all(text, F.lit(TITLED), F.lit(1))
    words = F.array_distinct(F.regexp_extract_all(F.array_join(names, " "), F.lit(NAME_WORD), F.lit(0)))
    return F.when(F.size(words) > 0, F.concat(
        F.lit(ENTITY + r"|(?<![\p{L}\p{M}])(?:"), F.array_join(words, "|"), F.lit(r")(?![\p{L}\p{M}])"))).otherwise(ENTITY)


def entities_in(text: Column, pattern: Column) -> Column:
    return F.regexp_extract_all(text, pattern, F.lit(0))


def redrawn(found: DataFrame, key: str) -> DataFrame:
    """``entity`` and ``attempt`` of those whose first surrogate was taken.

    ``found`` has a column ``entity``.  A surrogate is taken if it is itself an
    entity of the corpus or belongs to another entity that drew it sooner.
    """
    entities = durable(found.select("entity").distinct())
    real = entities.select(F.col("entity").alias("drawn"), F.lit(True).alias("is_real"))
    turn = Window.partitionBy("drawn").orderBy("attempt", "entity")
    attempts = entities.withColumn("attempt", F.lit(0))
    while True:
        drawn = (attempts.withColumn("drawn", surrogate(F.col("entity"), key, F.col("attempt")))
                 .withColumn("turn", F.row_number().over(turn)).join(real, "drawn", "left"))
        checked = durable(drawn.select("entity", "attempt", (F.col("is_real").isNotNull() | (F.col("turn") > 1)).alias("taken")))
        if checked.where("taken").isEmpty():
            return checked.where("attempt > 0").select("entity", "attempt")
        attempts = checked.select("entity", (F.col("attempt") + F.col("taken").cast("int")).alias("attempt"))


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with surrogates in ``text``, and ``n_entities`` replaced in each.

    Each word of a name counts.  Null texts stay null with 0 entities.  A column
    named ``n_entities`` or ``attempts`` gives way.  ``n_chars``, if there, follows the new text.
    """
    documents = documents.drop("n_entities", "attempts")
    pattern = entity_pattern(F.col("text"))
    found = durable(documents.select("doc_id", F.explode(F.array_distinct(entities_in(F.col("text"), pattern))).alias("entity"))
                    .where(_is_personal(F.col("entity"))))
    by_document = stored(found.join(redrawn(found, key), "entity").distinct().groupBy("doc_id").agg(
        F.map_from_entries(F.collect_set(F.struct("entity", "attempt"))).alias("attempts")), "redrawn-surrogates")
    entities = entities_in(F.col("text"), pattern)

    def rewrite(before: Column, entity: Column) -> Column:
        attempt = F.coalesce(F.try_element_at("attempts", entity), F.lit(0))
        changed = F.when(_is_personal(entity), surrogate(entity, key, attempt)).otherwise(entity)
        return F.concat(before, F.coalesce(changed, F.lit("")))

    text = F.when(F.col("n_entities") > 0, F.array_join(
        F.zip_with(F.split("text", pattern, -1), entities, rewrite), "")).otherwise(F.col("text"))
    changed = (documents.join(by_document, "doc_id", "left")
               .withColumn("n_entities", F.coalesce(F.size(F.filter(entities, _is_personal)), F.lit(0))).withColumn("text", text))
    if "n_chars" in documents.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return changed.select(*documents.columns, "n_entities")
