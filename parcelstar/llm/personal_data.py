"""Personal data in documents: patterns, checksums and nearby words.

Regular expressions propose spans, checksums confirm those that have one
(Luhn for payment cards, mod-97 for bank accounts), and words that stand
before a span, or before the list it is in, raise or lower its score.  Everything is a column expression
on the row of the document, so there is no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.spans import digits, match_spans

# Possessive quantifiers and look-behinds only spare the matcher hopeless
# starts in long runs; they don't change what matches.  The look-behinds stand
# after a first character, which most places already lack.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?<![0-9]{2})(?<![0-9][\x20-][0-9])(?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
SOCIAL = r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])"

# Characters of a bank account number by country.  Words that follow it look
# like further groups, so only the length tells where it ends.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _account_numbers() -> str:
    def rest(size: int, countries: str) -> str:
        groups, left = divmod(size - 4, 4)
        last = rf"\x20?[A-Z0-9]{{{left}}}" if left else ""
        return rf"(?<=(?:{countries.replace(' ', '|')})[0-9]{{2}})(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}"
    return r"[A-Z](?<!\w[A-Z])[A-Z][0-9]{2}(?:" + "|".join(rest(*c) for c in IBAN_COUNTRIES.items()) + r")\b"


IBAN = _account_numbers()

BASE_KINDS = ("email", "ip", "card", "phone")
MIN_SCORE = 0.5

# Words that make the kind after them likelier, in the corpus's languages.
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|contact|write|kontakt|correo|courriel)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|adresse|servidor|serveur)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|credit|karte|tarjeta|carte)\b",
    "phone": r"(?i)\b(?:phone|tel|call|mobile|fax|telefon|llame|appelez)\b",
    "iban": r"(?i)\b(?:iban|account|bank|konto|cuenta|compte)\b",
    "social": r"(?i)\b(?:ssn|social security|insurance|taxpayer)\b",
}
# Words that speak of examples or part numbers rather than of a person.
AGAINST = r"(?i)\b(?:version|part no|serial|isbn|order no|invoice no)\b"


def _small_parts(value: Column) -> Column:
    """All four numbers of a dotted quad are at most 255."""
    part = lambda p: F.regexp_replace(p, "^0+(?=.)", "")
    return F.forall(F.split(value, r"\."), lambda p: (F.length(part(p)) <= 3) & (part(p).cast("int") <= 255))


def _mod97(value: Column) -> Column:
    """Whether an account number passes the mod-97 check: the first four
    characters move to the end, letters count 10 to 35, the rest is 1."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


def _findings(text: Column) -> Column:
    def kind(rank: int, name: str, pattern: str, score: float, keep=None, where: Column | None = None) -> Column:
        against = lambda before: before.rlike(AGAINST)
        weigh = lambda before: F.when(before.rlike(CONTEXT[name]), F.when(against(before), 0).otherwise(1)).when(against(before), -1)
        found = match_spans(text, pattern, where, weigh)
        if keep is not None:
            found = F.filter(found, lambda s: keep(s["value"]))
        scored = F.transform(found, lambda s: F.struct(
            F.lit(rank).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), F.lit(name).alias("kind"),
            (F.lit(score) + 0.3 * s["weight"]).alias("score"),
            s["value"].alias("value")))
        return scored if name in BASE_KINDS else F.filter(scored, lambda s: s["score"] >= MIN_SCORE)

    size = lambda v: F.length(digits(v))
    return F.concat(
        kind(0, "email", EMAIL, 0.7, where=text.contains("@")),
        kind(1, "ip", IP, 0.5, _small_parts),
        kind(2, "card", CARD, 0.7, lambda v: F.call_function("luhn_check", digits(v))),
        kind(3, "phone", PHONE, 0.5, lambda v: size(v).between(8, 15), text.contains("+")),
        kind(4, "iban", IBAN, 0.7, _mod97),
        kind(5, "social", SOCIAL, 0.3),
    )


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data per document, over the whole text.

    Returns ``id_col`` and ``findings`` (array of rank, start, end, kind,
    score, value), by kind, then position.  Positions count code points,
    ends are exclusive.  Addresses, numeric hosts, cards and phones that pass
    their checks are always reported, whatever their score; bank accounts
    and social security numbers need a score of ``MIN_SCORE``.

    Each input row gives one row, repeated ones too; NULL and empty texts
    have no findings.  Other columns are ignored."""
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.select(id_col, _findings(F.col("text")).alias("findings"))
