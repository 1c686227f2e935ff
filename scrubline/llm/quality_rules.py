"""Line-first cleaning: drop poor lines, then documents that lose too much text.

Every line is judged by itself, by one set of rules for lines of any length:
is it full of symbols, is it navigation, is it a notice? Single words prove
nothing, as an article may be about cookies or copyright: labels have to make
up most of a line, and notices most of its sentences. Failing lines go. A document is rejected if too little of
its text is left, if it has few words, or if it mostly repeats itself.

All of it is built-in column arithmetic on one row at a time: no shuffle, and
nothing but Spark expressions. A null text counts as empty, and an empty one
is rejected for its few words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"

# Share of a line's characters that may be symbols, and of a text's words that may repeat.
MOST_SYMBOLS = 0.05
MOST_REPEATED = 0.5
FEWEST_WORDS = 50
# Share of a document's characters that has to be left after cleaning.
LEAST_LEFT = 0.5

# A menu has a few separators, so many for each word, or consists of navigation labels for the most part.
FEWEST_SEPARATORS = 3
MENU_SEPARATORS = 0.2
MOST_LABELS = 0.5
# Share of a line's sentences that may be notices.
MOST_NOTICES = 0.5
SEPARATORS = "[|»›>·•]"
# Labels of links in English, German, French and Spanish.
LABELS = (
    r"(?i)(?<![\w'])(home( ?page)?|menu|log ?(in|out)|sign (in|up|out)|register|search|next|previous|back to top|share|print|read more|"
    r"skip to content|(about|contact)( us)?|subscribe|sitemap|news|"
    r"startseite|anmelden|abmelden|registrieren|suche|weiter(lesen)?|zurück|nach oben|teilen|drucken|mehr lesen|kontakt|über uns|menü|impressum|datenschutz|"
    r"accueil|(se )?(connecter|déconnecter)|connexion|s'inscrire|inscription|recherche[r]?|suivant|précédent|haut de page|partager|imprimer|lire la suite|"
    r"(nous )?contacter|à propos|actualités|plan du site|"
    r"inicio|(iniciar|cerrar) sesión|registrarse|buscar|siguiente|anterior|volver arriba|compartir|imprimir|leer más|contacto|sobre nosotros|noticias|menú)(?!\w)"
)
# What only notices say, in any sentence.
NOTICES = (
    r"(?i)all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados|"
    r"(©|\(c\)|copyright) *(©|\(c\))? *(by +)?(19|20)\d\d|"
    r"\b(use|uses|using|accept|enable|allow|store|reject)( all| of| our)? cookies|cookie (policy|settings|preferences|consent|notice)|"
    r"(verwende[nt]|nutz(en|t)|akzeptieren)( sie| wir)?( alle)? cookies|(utilis(e|ons)|accepte[rz]?)( des| les| tous les)? cookies|(usa(mos)?|utiliza(mos)?|acept(a|e|ar))( las| todas las)? cookies|"
    r"(enable|activate|requires|turn on) javascript|javascript (is|must be|seems to be) (disabled|enabled|required|turned)|"
    r"by (staying|continuing|using|browsing|clicking)\b.{0,60}\byou (agree|accept|consent)|"
    r"(released|licensed|distributed) under (the|a|an|cc)\b|^\W*powered by|lorem ipsum"
)
# What notices speak of, and articles too: it tells a notice only in a sentence of a few words.
NOTICE_TOPICS = (
    r"(?i)terms (of (use|service)|and conditions)|privacy policy|copyright|nutzungsbedingungen|datenschutzerklärung|"
    r"mentions légales|conditions d'utilisation|politique de confidentialité|aviso legal|condiciones de uso|política de privacidad"
)
FEW_WORDS = 6
# A piece of every notice and topic. Most lines have none and need no closer look.
TRACES = (
    r"(?i)cookie|javascript|copyright|©|\(c\)|reserv|réserv|vorbehalten| under |powered|lorem|you (?:agree|accept|consent)|"
    r"terms |privac|nutzungsb|datenschutze|légales|legal|condi[ct]i|confiden"
)


def _words(text: Column) -> Column:
    """The words of a text, split at ASCII white space."""
    bare = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[ \t-\r]+"))


def _keeps_line(line: Column) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules; a blank one does."""
    count = lambda pattern: F.regexp_count(line, F.lit(pattern))
    odd = (count(SYMBOLS) > MOST_SYMBOLS * F.length(line)) | (count("!!+") > 2)
    # Each rule starts with what is cheap to see and rules out most lines.
    words = count(r"[^\s|»›>·•]+")
    separators = count(SEPARATORS)
    parted = (separators >= FEWEST_SEPARATORS) & (separators >= MENU_SEPARATORS * words)
    # What is left of the line without its labels.
    others = F.regexp_count(F.regexp_replace(line, LABELS, " "), F.lit(r"[\p{L}\p{N}]+"))
    is_sentence = F.substring(F.rtrim(line), -1, 1).isin(".", "!", "?")
    labels = ~is_sentence & line.rlike(LABELS) & (others <= (1 - MOST_LABELS) * words)
    sentences = F.split(line, r"(?<=[.!?])\s+")
    is_notice = lambda s: s.rlike(NOTICES) | s.rlike(NOTICE_TOPICS) & (F.regexp_count(s, F.lit(r"\S+")) <= FEW_WORDS)
    notices = line.rlike(TRACES) & (F.size(F.filter(sentences, is_notice)) >= MOST_NOTICES * F.size(sentences))
    return ~(odd | parted | labels | notices)


def clean_lines(docs: DataFrame) -> DataFrame:
    """Clean the ``text`` of every row and judge the row.

    Returns one row for each row, with these columns:

    * ``row``: the row as it was
    * ``cleaned``: its text without the lines that fail a rule
    * ``n_words``, ``word_chars``: words, and characters in them
    * ``n_symbols``: characters that prose seldom has
    * ``n_dup_lines``: lines with a word that are equal to an earlier line
    * ``n_repeat_words``: words inside a run of three words that the text has twice or more
    * ``n_lines_removed``: lines that failed
    * ``base_failed``: too few words, or too many repeated ones
    * ``kept``: neither that, nor too much text lost with the lines removed
    """
    text = F.coalesce("row.text", F.lit(""))
    split = docs.select(F.struct("*").alias("row")).select("row", _words(text).alias("words"), F.split(text, "\n").alias("lines"))
    has_word = lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""
    counted = split.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.filter("lines", has_word).alias("full_lines"),
        F.size("lines").alias("n_lines"),
        F.filter("lines", _keeps_line).alias("good_lines"),
        # A hash for each run of three words, in the order of their first words.
        F.transform(
            F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
            lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)),
        ).alias("runs"),
    )
    # Most texts repeat nothing; only the others get their runs sorted.
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    pairs = F.sort_array(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    paired = counted.withColumn("pairs", F.when(repeats, pairs)).drop("runs")
    same = lambda pair, i: (pair["run"] == F.get("pairs", i - 1)["run"]) | (pair["run"] == F.get("pairs", i + 1)["run"])
    starts = F.sort_array(F.transform(F.filter("pairs", same), lambda pair: pair["at"]))
    started = paired.withColumn("starts", starts).drop("pairs")
    # A repeated run adds its three words, less those that the next one covers.
    added = F.transform("starts", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("starts", i + 1) - at, F.lit(3))))
    repeated = F.coalesce(F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0).cast("long"))
    judged = started.select(
        "row",
        F.array_join("good_lines", "\n").alias("cleaned"),
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"),
        (F.col("n_lines") - F.size("good_lines")).cast("long").alias("n_lines_removed"),
    )
    failed = (F.col("n_words") < FEWEST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    left = F.length("cleaned") >= LEAST_LEFT * F.length(F.coalesce("row.text", F.lit("")))
    judged = judged.select("*", failed.alias("base_failed"), (~failed & left).alias("kept"))
    # A generated column keeps the optimizer from moving a caller's filter below the steps
    # above, where each use of an array would compute it anew for every element.
    return judged.select(F.explode(F.array(F.struct("*"))).alias("found")).select("found.*")
