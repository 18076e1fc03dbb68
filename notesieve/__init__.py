"""Find, extract and classify term mentions in large tables of clinical notes."""

from notesieve.classes import CLASSES
from notesieve.lexicon import Keywords, Lexicon, Rule

__all__ = ["CLASSES", "Keywords", "Lexicon", "Rule"]
