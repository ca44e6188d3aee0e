"""Voters (labeling functions) for weak supervision. Each either flags a text as toxic or abstains."""

import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barkeep.llm.toxicity.terms import STEM_MARK, Terms

# A text's votes are packed into a bitmask, and the label model gets one row per distinct bitmask.
MAX_VOTERS = 18

# Common abusive terms by category, in English and then German, French and Spanish. `stem*` is a prefix match.
SEED_LEXICONS = {
    "slights on intelligence": "cretin* dimwit* dumb dumbass halfwit* idiot* imbecile* moron* stupid*",
    "contempt": "clown clowns coward* loser losers lowlife* pathetic useless worthless",
    "disgust": "disgusting filth* garbage repulsive scum scumbag* trash vermin vile",
    "profanity": "asshole* bastard* bitch* bullshit fuck* shit shitty",
    "abuse in other languages": "abschaum arschloch* dummkopf vollidiot* abruti* connard* ordure* salaud* "
    "cabrón escoria estúpid* gilipollas imbécil*",
}

# Regular expressions in RE2 syntax.
SEED_PATTERNS = {
    "name-calling": r"(?i)\byou(?:'re| are)? (?:such an?|nothing but|a (?:complete|total|piece of)|piece of) ",
    "threat": r"(?i)\b(?:i(?:'ll| will|'m going to)|gonna) (?:beat|destroy|hurt|kill) you\b",
    "dismissal": r"(?i)\b(?:drop dead|go to hell|kill yourself|nobody (?:likes|wants) you|shut up)\b",
    "masked swearing": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole)",
    "shouting": r"(?:\b[A-Z]{2,} ){3}[A-Z]{2,}!",
}

_MINED_LEXICONS_PER_KIND = 3


@dataclass(frozen=True)
class Voters:
    """Named voters: lexicons flag texts containing any of their terms, and patterns flag texts they match."""

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    def __post_init__(self):
        if not 1 <= len(self.names) <= MAX_VOTERS:
            raise ValueError(f"There must be 1 to {MAX_VOTERS} voters.")

    @classmethod
    def seeds(cls) -> "Voters":
        return cls(
            {name: terms.split() for name, terms in SEED_LEXICONS.items()},
            SEED_PATTERNS,
        )

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    @property
    def terms(self) -> list[str]:
        return sorted({term for terms in self.lexicons.values() for term in terms})

    def with_mined(self, terms: Sequence[str]) -> "Voters":
        """Return a copy with up to six more lexicons, hashing the words and stems in `terms` into three each."""
        mined: dict[str, list[str]] = {}
        for term in terms:
            kind = "stems" if term.endswith(STEM_MARK) else "words"
            mined.setdefault(
                f"mined {kind} {zlib.crc32(term.encode()) % _MINED_LEXICONS_PER_KIND}",
                [],
            ).append(term)
        return Voters({**self.lexicons, **dict(sorted(mined.items()))}, self.patterns)

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return a bitmask for each text, with bit i set if voter i flags it."""
        terms = self.terms
        term_masks = dict.fromkeys(terms, 0)
        for voter_idx, lexicon in enumerate(self.lexicons.values()):
            for term in lexicon:
                term_masks[term] |= 1 << voter_idx
        text_idx, term = Terms(texts).find(terms)
        votes = np.zeros(len(texts), np.int64)
        np.bitwise_or.at(
            votes, text_idx, np.array(list(term_masks.values()), np.int64)[term]
        )
        for voter_idx, pattern in enumerate(
            self.patterns.values(), start=len(self.lexicons)
        ):
            votes[
                pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            ] |= (1 << voter_idx)
        return votes
