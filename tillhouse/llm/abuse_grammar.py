"""A weighted finite-state grammar for detecting insults and threats.

A lexicon maps words and punctuation to input symbols for five transducers, composed into one. Two detect insults
and threats, and three reweight each match by its context in the clause. The weight increases if the match targets
a person, and decreases if it is negated or appears in quoted or reported speech.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import bytes_and_offsets
from tillhouse.llm.transducers import ANY, Arc, Transducer, compose
from tillhouse.llm.words import Words, fold, build_fold_table, split_at_spaces

(
    WORD,
    RUDE,
    HARM,
    SPEAKER,
    PERSON,
    ONESELF,
    FILLER,
    BOOSTER,
    NOT,
    SAYS,
    QUOTE,
    COMMA,
    STOP,
    LINE_END,
) = range(14)
INSULT, THREAT = FINDINGS = ("insult", "threat")

# The closed word classes, in English, German, French and Spanish.
WORD_CLASSES = {
    HARM: "kill murder strangle stab shoot punch hurt destroy töten umbringen erschlagen tuer frapper matar golpear",
    SPEAKER: "i we i'll we'll i'm we're i'd ich wir je nous yo voy vamos",
    PERSON: "you you're u he he's she she's they they're him her them du dich euch tu toi te t'es vous tú eres usted",
    ONESELF: "yourself yourselves",
    FILLER: "a an are is am be was were do will shall would going gonna want to all just like think "
    "bist seid ein eine werde werden es êtes un une vais allons ne una",
    BOOSTER: "so such very really total totally complete completely absolute utter fucking damn "
    "völlig verdammter vraiment tellement muy maldito",
    NOT: "not never no nobody aren't isn't wasn't don't doesn't won't wouldn't ain't "
    "nicht nie kein keine pas jamais nunca",
    SAYS: "said says told tells wrote writes called calls claimed claims shouted yelled quoted reported "
    "sagte schrieb nannte disait écrit traité dijo escribió llamó",
    QUOTE: '"',
    COMMA: ", :",
    STOP: ". ! ? ; but aber mais pero",
}
# Words that are insults in nearly every context. Corpus-specific insults are learned from the corpus labels.
INSULTS = (
    "idiot idiots moron morons imbecile imbeciles cretin stupid dumbass halfwit scumbag bastard asshole bitch "
    "dummkopf arschloch vollidiot schwachkopf imbécile crétin connard salaud idiota imbécil estúpido gilipollas"
)

INSULT_TRANSDUCER = Transducer(
    Arc(("stressed",), (RUDE,), "stressed", 1.5, INSULT),
    Arc(ANY, (RUDE,), "stressed", 1.0, INSULT),
    Arc(ANY, (BOOSTER,), "stressed"),
    Arc(ANY, (FILLER,), ANY),
)
THREAT_TRANSDUCER = Transducer(
    Arc(("intent to harm",), (PERSON,), "start", 4.0, THREAT),
    Arc(("intent towards",), (HARM,), "start", 4.0, THREAT),
    Arc(("harm", "intent to harm"), (ONESELF,), "start", 4.0, THREAT),
    Arc(("intent",), (HARM,), "intent to harm"),
    Arc(("intent",), (PERSON,), "intent towards"),
    Arc(("person",), (SPEAKER,), "intent towards"),
    Arc(ANY, (SPEAKER,), "intent"),
    Arc(ANY, (PERSON,), "person"),
    Arc(ANY, (HARM,), "harm"),
    Arc(ANY, (FILLER, BOOSTER, NOT), ANY),
)
TARGET_TRANSDUCER = Transducer(
    Arc(ANY, (PERSON, THREAT), "aimed"),
    Arc(("aimed",), (INSULT,), "aimed", 3.0),
    Arc(ANY, (FILLER, BOOSTER, NOT), ANY),
)
NEGATION_TRANSDUCER = Transducer(
    Arc(("start",), (NOT,), "denied"),
    Arc(("denied",), FINDINGS, "denied", 0.1),
    Arc(ANY, (FILLER, BOOSTER, HARM, PERSON), ANY),
)
REPORTED_SPEECH_TRANSDUCER = Transducer(
    Arc(("reported", "quoted"), FINDINGS, ANY, 0.15),
    Arc(("quoted",), (QUOTE,), "start"),
    Arc(("quoted",), ANY, "quoted"),
    Arc(ANY, (QUOTE,), "quoted"),
    # First-person attribution ("I said") does not count as reported speech.
    Arc(("start", "speaker"), (SPEAKER,), "speaker"),
    Arc(("speaker",), ANY, "start"),
    Arc(ANY, (SAYS,), "reported"),
    Arc(ANY, (STOP,), "start"),
    Arc(ANY, ANY, ANY),
)
CASCADE = (
    INSULT_TRANSDUCER,
    THREAT_TRANSDUCER,
    TARGET_TRANSDUCER,
    NEGATION_TRANSDUCER,
    REPORTED_SPEECH_TRANSDUCER,
)

# Normalise typographic quotes to ASCII. Any other non-ASCII symbol is treated as a word separator.
PUNCTUATION_REPLACEMENTS = {
    "[“”„«»]": '"',
    "[‘’]": "'",
    r"[^\p{L}\p{M}\p{N}\x00-\x7F]": " ",
}
TOKEN_BYTE_MAP = build_fold_table(rb"""[^a-z0-9'\x80-\xFF",:.!?;\n]""")
IS_PUNCTUATION = bytes(byte in b'",:.!?;\n' for byte in range(256))
STEM_PREFIX_BYTES = 3


class AbuseGrammar:
    def __init__(self, stems: Mapping[str, float]):
        """``stems`` maps additional insult prefixes to weights. A trailing space requires a whole-word match."""
        self._stems = {**stems, **{f"{word} ": 1.0 for word in INSULTS.split()}}
        self._classes = {
            word: symbol
            for symbol, words in WORD_CLASSES.items()
            for word in words.split()
        }
        self._classes["\n"] = LINE_END
        prefixes = {
            stem.rstrip(" ").encode()[:STEM_PREFIX_BYTES] for stem in self._stems
        }
        self._stem_heads = pa.array(sorted(prefixes), pa.large_binary())
        self._class_words = pa.array(
            [word.encode() for word in self._classes], pa.large_binary()
        )
        self._longest_stem = max(map(len, self._stems))
        self._machine = compose(CASCADE, range(LINE_END + 1))

    def parse(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, list[list[tuple[str, str, float]]]]:
        """Return each text's token count and matched clauses as (text, kind, weight). Requires valid UTF-8."""
        tokens = _tokenize(texts)
        symbols, weights = self._look_up(tokens.spellings)
        # The transducer resets on each line, so lines without a RUDE or HARM token cannot match and are skipped.
        line_starts = np.union1d(np.flatnonzero(symbols == LINE_END), tokens.bounds)
        triggers = np.flatnonzero((symbols == RUDE) | (symbols == HARM))
        candidate_lines = np.unique(np.searchsorted(line_starts, triggers, "right") - 1)
        starts = line_starts[candidate_lines]
        stops = line_starts[candidate_lines + 1]
        clauses = [[] for _ in range(len(texts))]
        for row, start, stop in zip(
            np.searchsorted(tokens.bounds, starts, "right") - 1, starts, stops
        ):
            for first, end, kind, weight in self._clauses(
                symbols[start:stop].tolist(), weights[start:stop].tolist()
            ):
                clause_text = b" ".join(
                    tokens.spellings[start + first : start + end].to_numpy(False)
                ).decode()
                clauses[row].append((clause_text, kind, weight))
        return np.diff(tokens.bounds), clauses

    def _look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = tokens.dictionary_encode()
        vocab = encoded.dictionary
        token_ids = encoded.indices.to_numpy()
        has_stem_prefix = pc.is_in(
            pc.binary_slice(vocab, 0, STEM_PREFIX_BYTES), self._stem_heads
        )
        candidate_ids = np.flatnonzero(
            pc.or_(has_stem_prefix, pc.is_in(vocab, self._class_words)).to_numpy(False)
        )
        symbols = np.full(len(vocab), WORD, np.uint8)
        weights = np.ones(len(vocab))
        for token_id, word in zip(
            candidate_ids, vocab.take(candidate_ids).to_numpy(False)
        ):
            symbols[token_id], weights[token_id] = self._classify(word.decode())
        return symbols[token_ids], weights[token_ids]

    def _classify(self, word: str) -> tuple[int, float]:
        if word in self._classes:
            return self._classes[word], 1.0
        stem = f"{word} "[: self._longest_stem]
        while stem and stem not in self._stems:
            stem = stem[:-1]
        return (RUDE, self._stems[stem]) if stem else (WORD, 1.0)

    def _clauses(
        self, symbols: list[int], weights: list[float]
    ) -> Iterator[tuple[int, int, str, float]]:
        """Run the transducer over a line and yield (start, stop, kind, total weight) for each matched clause."""
        state = 0
        clause_start = 0
        score = 0.0
        kind = INSULT
        for position, symbol in enumerate([*symbols, LINE_END]):
            state, output, weight = self._machine[state][symbol]
            if output in FINDINGS:
                score = score + weight * weights[position]
                kind = THREAT if output == THREAT else kind
            elif output in (STOP, LINE_END):
                if score:
                    yield clause_start, position, kind, score
                clause_start = position + 1
                score = 0.0
                kind = INSULT


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase words and single punctuation marks, preserving apostrophes within words."""
    texts = pc.utf8_lower(texts.cast(pa.large_string()))
    for pattern, replacement in PUNCTUATION_REPLACEMENTS.items():
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    data, offsets = bytes_and_offsets(texts)
    data = fold(data, TOKEN_BYTE_MAP)
    is_punctuation = fold(data, IS_PUNCTUATION).view(bool)
    tokens = split_at_spaces(data, offsets, is_punctuation | np.roll(is_punctuation, 1))
    trimmed = pc.ascii_trim(tokens.spellings.view(pa.large_string()), "'")
    return tokens._replace(spellings=trimmed.view(pa.large_binary()))
