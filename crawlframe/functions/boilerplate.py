"""Boilerplate removal: which text blocks of a page are its main text.

The rules are those of the published paragraph classification for boilerplate
removal (Pomikalek, 2011). A block is classed first on its own, from its length
and its share of link text and stop words, and then from its neighbours. The
blocks of many pages are classed together, as columns.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BAD, SHORT, NEAR, GOOD = range(4)


@dataclass(frozen=True)
class Limits:
    """Lengths in characters, densities as shares; the defaults are the published values."""

    short_length: int = 70
    long_length: int = 200
    stop_words_near: float = 0.30
    stop_words_good: float = 0.32
    links: float = 0.2
    heading_distance: int = 200


@dataclass(frozen=True)
class Blocks:
    """Columns of text blocks; the blocks of a ``page`` stand together and in order."""

    page: np.ndarray
    length: np.ndarray
    heading: np.ndarray
    linked: np.ndarray
    stop_density: np.ndarray
    copyright: np.ndarray

    def beside(self, wanted: np.ndarray, step: int) -> np.ndarray:
        """The nearest wanted block of the same page before (-1) or after (1) each block; -1 where there is none."""
        if step > 0:
            return np.where((found := Blocks.beside(self.reversed(), wanted[::-1], -1)[::-1]) < 0, -1, len(wanted) - 1 - found)
        seen = np.maximum.accumulate(np.where(wanted, np.arange(len(wanted)), -1))
        seen = np.concatenate([[-1], seen[:-1]])
        return np.where((seen >= 0) & (self.page[seen] == self.page), seen, -1)

    def reversed(self) -> Blocks:
        return Blocks(*(getattr(self, name)[::-1] for name in self.__dataclass_fields__))


def first_classes(blocks: Blocks, limits: Limits) -> np.ndarray:
    """The class of each block on its own."""
    short = blocks.length < limits.short_length
    good = (blocks.stop_density >= limits.stop_words_good) & (blocks.length > limits.long_length)
    return np.select(
        [blocks.copyright | (blocks.linked / blocks.length > limits.links), short & (blocks.linked > 0), short, good,
         blocks.stop_density >= limits.stop_words_near], [BAD, BAD, SHORT, GOOD, NEAR], BAD)


def is_main_text(blocks: Blocks, limits: Limits = Limits()) -> np.ndarray:
    """Whether each block belongs to its page's main text."""
    if not len(blocks.page):
        return np.zeros(0, bool)
    classes = own = first_classes(blocks, limits)
    ends = np.cumsum(blocks.length)

    def good_follows() -> np.ndarray:
        after = blocks.beside(classes == GOOD, 1)
        return (after >= 0) & (ends[after] - blocks.length[after] - ends <= limits.heading_distance)

    def neighbours(wanted: np.ndarray) -> list[np.ndarray]:
        """Classes of the nearest wanted blocks on both sides; the ends of a page are bad."""
        return [np.where(at >= 0, classes[at], BAD) for at in (blocks.beside(wanted, -1), blocks.beside(wanted, 1))]

    classes = np.where(blocks.heading & (classes == SHORT) & good_follows(), NEAR, classes)
    before, after = neighbours((classes == GOOD) | (classes == BAD))
    first_before, first_after = neighbours(classes != SHORT)
    near = ((before == BAD) & (first_before == NEAR)) | ((after == BAD) & (first_after == NEAR))
    classes = np.where(classes == SHORT, np.where(before == after, before, np.where(near, GOOD, BAD)), classes)
    before, after = neighbours((classes == GOOD) | (classes == BAD))
    classes = np.where(classes == NEAR, np.where((before == BAD) & (after == BAD), BAD, GOOD), classes)
    return (classes == GOOD) | (blocks.heading & (classes == BAD) & (own != BAD) & good_follows())
