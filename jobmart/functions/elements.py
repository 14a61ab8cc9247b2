"""Extract raw element text from HTML, the only step with no built-in Spark function.

A layout maps field names to selectors, and `extract` returns the matches as a struct. Pages are
parsed in batches with vectorized Arrow and NumPy kernels; Python processes only the distinct tags.
Defaults, fallbacks and label lookups are handled by column expressions.
"""

import re
import sys
from collections import Counter
from collections.abc import Iterator, Mapping
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import ArrayType, DataType

from jobmart.functions.text import WHITE_SPACE
from jobmart.schemas import LONG, TEXT, schema

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches a comment, a whole script or style element, a tag, or a declaration. Unterminated markup
# extends to the end of the page.
_MARKUP = "(?is)" + "|".join(
    [
        r"<!--.*?(?:-->|$)",
        *(
            rf"<{name}[\s/>].*?(?:</{name}(?:[\s/][^>]*)?>|$)"
            for name in ("script", "style")
        ),
        r"""</?[a-z](?:[^>=]|=\s*(?:"[^"]*"?|'[^']*'?|[^\s>]*))*>?""",
        r"<[!?/][^>]*>?",
    ]
)
_PIECE = f"(?s)^(?P<markup>{_MARKUP}|)(?P<text>.*)"
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)(.*)>", re.DOTALL | re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_LINK = r""" href=(?:"[^"']*"|'[^"']*')"""
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Parsing uses many times more memory than the raw HTML, so limit batches by bytes, not page count.
_BYTES_AT_ONCE = 2 << 20

# Token delimiter. This byte never occurs in valid UTF-8.
_FENCE = b"\xff"


class Tag(NamedTuple):
    """Element filter by tag name, required `classes` and exact or substring `attribute` value."""

    name: str
    classes: str = ""
    attribute: str = "class"
    equals: str | None = None
    contains: str = ""

    def fits(self, attributes: Mapping[str, str]) -> bool:
        value = attributes.get(self.attribute, "")
        return (
            self.contains in value
            and self.equals in (None, value)
            and all(
                css_class in attributes.get("class", "").split()
                for css_class in self.classes.split()
            )
        )


class Selector(NamedTuple):
    """Descendant selector for the first element, or all elements, matching `path`.

    `read` is "text", "href", "place" (the text, element position and parent position), or a
    nested layout to apply within the element.
    """

    path: tuple[Tag, ...]
    read: "str | Layout"
    every: bool


Layout = Mapping[str, Selector]


def first(*path: Tag, read: str | Layout = "text") -> Selector:
    """Select the first matching element in document order, or null if none matches."""
    return Selector(path, read, every=False)


def every(*path: Tag, read: str | Layout = "text") -> Selector:
    """Select all matching elements in document order."""
    return Selector(path, read, every=True)


def extract(html: str, layout: Layout) -> Column:
    """Parse HTML into a struct with one field per `layout` entry. Null is treated as an empty page.

    Element text has entities decoded, `br` converted to a newline and outer whitespace trimmed.
    An unclosed element ends with its parent, or at the end of the page.
    """

    def parse_pages(pages: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_extract_batch(batch, layout) for batch in _portions(pages)]
        )

    # Mark the UDF nondeterministic so Spark cannot copy it into pushed-down filters and parse twice.
    return arrow_udf(parse_pages, _infer_data_type(layout)).asNondeterministic()(
        expr(html)
    )


def _portions(pages: pa.Array) -> Iterator[pa.Array]:
    """Split pages into batches of up to `_BYTES_AT_ONCE` bytes, not counting each one's last page."""
    sizes = pc.binary_length(pages).fill_null(0).to_numpy()
    batch_ids = (sizes.cumsum(dtype=np.int64) - sizes) // _BYTES_AT_ONCE
    _, starts, lengths = np.unique(batch_ids, return_index=True, return_counts=True)
    return map(pages.slice, starts, lengths)


def _extract_batch(pages: pa.Array, layout: Layout) -> pa.Array:
    encoded = pages.fill_null("").dictionary_encode()
    distinct_pages = _Pages(encoded.dictionary)
    return distinct_pages.read(distinct_pages.bounds[:-1], layout).take(encoded.indices)


def _infer_data_type(read: str | Layout) -> DataType:
    if isinstance(read, str):
        return (
            schema(text=TEXT, position=LONG, parent=LONG) if read == "place" else TEXT
        )
    fields = (
        (name, _infer_data_type(selector.read), selector.every)
        for name, selector in read.items()
    )
    return schema(
        **{
            name: ArrayType(dtype) if is_array else dtype
            for name, dtype, is_array in fields
        }
    )


def _parse_tag(markup: str) -> tuple[str, int, dict[str, str]]:
    """Parse a tag into its name, nesting depth delta and attributes."""
    match = _TAG.fullmatch(markup)
    name = match[2].lower() if match else ""
    if name in ("", "script", "style"):
        return "", 0, {}
    if match[1]:
        return name, -1, {}
    attributes = reversed(_ATTRIBUTE.findall(match[3]))
    is_self_closing = (
        name in _VOID_TAGS or match[3] == "/" or match[3].endswith((" /", '"/', "'/"))
    )
    return (
        name,
        int(not is_self_closing),
        {key.lower(): unescape("".join(value)) for key, *value in attributes},
    )


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand `[start, stop)` ranges into list offsets and a flat array of their values."""
    sizes = np.maximum(stops - starts, 0)
    offsets = np.concatenate([[0], sizes.cumsum()])
    return offsets, np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def _compute_depths(deltas: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    depth = deltas.cumsum(dtype=np.int32)
    return depth - np.repeat(depth[bounds[:-1]], np.diff(bounds)) - (deltas > 0)


def _resolve_nesting(
    name: np.ndarray, deltas: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end position of each element and the nesting depth of each start tag."""
    depth = _compute_depths(deltas, bounds)
    page_end = np.repeat(bounds[1:], np.diff(bounds))
    ends = np.where(deltas > 0, page_end, np.arange(len(deltas), dtype=np.int32))
    ends[bounds[:-1]] = bounds[1:]

    # After a stable sort by depth, each end tag immediately follows its start tag.
    tags = np.flatnonzero(deltas)
    level = depth[tags] - depth.min()
    tags = tags[level.astype(np.min_scalar_type(np.ptp(depth))).argsort(kind="stable")]
    closing = np.flatnonzero(deltas[tags] < 0)
    start, end = tags[closing - 1], tags[closing]
    paired = (start < end) & (end < ends[start]) & (depth[start] == depth[end])
    paired &= name[start] == name[end]
    if paired.all():
        ends[start] = end
        return ends, depth

    # Keep elements with no unmatched or missing end tag inside. Rematch the few others with a stack.
    mismatch_counts = np.bincount(end[~paired], minlength=len(deltas)).cumsum()
    well_formed = paired & (mismatch_counts[start] == mismatch_counts[end])
    ends[start[well_formed]] = end[well_formed]
    unresolved = deltas != 0
    deltas = deltas.astype(np.int32)
    current_page = None
    unresolved[start[well_formed]] = unresolved[end[well_formed]] = False
    positions = np.flatnonzero(unresolved)
    for pos, tag, tag_page in zip(
        positions.tolist(), name[unresolved].tolist(), page_end[unresolved].tolist()
    ):
        if tag_page != current_page:
            current_page = tag_page
            stack = []
            open_counts = Counter()
        if deltas[pos] > 0:
            stack.append((pos, tag))
            open_counts[tag] += 1
            continue
        previous_depth, closed_tag = len(stack), None
        while open_counts[tag] and closed_tag != tag:
            start_pos, closed_tag = stack.pop()
            open_counts[closed_tag] -= 1
            ends[start_pos] = pos
        deltas[pos] = len(stack) - previous_depth
    return ends, _compute_depths(deltas, bounds)


class _Pages:
    """A batch of pages as a flat token sequence. Each token is markup plus the text after it.

    An element is identified by its start tag's position and extends to `ends[position]`. Each
    page begins with a root token that has no markup; `bounds` holds the root positions.
    """

    def __init__(self, pages: pa.Array):
        raw = pages.cast(pa.large_binary())
        page_tokens = pc.split_pattern(
            pc.replace_substring_regex(raw, _MARKUP, _FENCE + rb"\0"), _FENCE
        )
        self.bounds = page_tokens.offsets.to_numpy()
        tokens = page_tokens.flatten().dictionary_encode()
        self.piece = tokens.indices.to_numpy()

        self.markup, texts = pc.extract_regex(
            tokens.dictionary.cast(pa.string()), _PIECE
        ).flatten()
        # Masking href values leaves only a few dozen distinct tags to parse.
        encoded_tags = pc.replace_substring_regex(
            self.markup, _LINK, " href=_ "
        ).dictionary_encode()
        self.kinds = [
            _parse_tag(markup) for markup in encoded_tags.dictionary.to_pylist()
        ]
        tag_ids = encoded_tags.indices.to_numpy().astype(np.intp).take(self.piece)
        names, deltas, _ = zip(*self.kinds)
        name_ids = np.unique(np.array(names, object), return_inverse=True)[1].take(
            tag_ids
        )
        token_deltas = np.array(deltas, np.int8).take(tag_ids)
        self.ends, self.depth = _resolve_nesting(name_ids, token_deltas, self.bounds)
        self.starts = np.flatnonzero(token_deltas >= 0)
        self.start_kind = tag_ids[self.starts]

        has_entities = pc.match_substring(texts, "&")
        decoded = pa.array(
            map(unescape, texts.filter(has_entities).to_pylist()), pa.string()
        )
        line_breaks = pa.array(
            ["\n" * (tag == ("br", 0)) for tag in zip(names, deltas)]
        )
        self.texts = pc.binary_join_element_wise(
            line_breaks.take(encoded_tags.indices),
            pc.replace_with_mask(texts, has_entities, decoded),
            "",
        )

    def read(self, elements: np.ndarray, spec: str | Layout) -> pa.Array:
        """Extract one value per element according to `spec` (see `Selector.read`)."""
        if spec == "text":
            offsets, token_positions = _expand_ranges(elements, self.ends[elements])
            parts = pa.ListArray.from_arrays(
                offsets, self.texts.take(self.piece[token_positions])
            )
            return pc.utf8_trim(pc.binary_join(parts, ""), WHITE_SPACE)
        if spec == "href":
            tags = self.markup.take(self.piece[elements]).dictionary_encode()
            links = [
                _parse_tag(tag)[2].get("href") for tag in tags.dictionary.to_pylist()
            ]
            return pa.array(links, pa.string()).take(tags.indices)
        if spec == "place":
            page_starts = self.bounds[self.bounds.searchsorted(elements) - 1]
            arrays = [
                self.read(elements, "text"),
                elements - page_starts,
                self._parents(elements) - page_starts,
            ]
            return pa.StructArray.from_arrays(arrays, ["text", "position", "parent"])
        fields = [self._find(elements, selector) for selector in spec.values()]
        return pa.StructArray.from_arrays(fields, list(spec))

    def _find(self, scopes: np.ndarray, selector: Selector) -> pa.Array:
        scope_ids = np.arange(len(scopes))
        matches = scopes
        for tag in selector.path:
            is_match = [
                name == tag.name and tag.fits(attributes)
                for name, _, attributes in self.kinds
            ]
            candidates = self.starts[np.array(is_match).take(self.start_kind)]
            offsets, indices = _expand_ranges(
                *candidates.searchsorted([matches + 1, self.ends[matches]])
            )
            pairs = (
                np.repeat(scope_ids, np.diff(offsets)) * len(self.ends)
                + candidates[indices]
            )
            pairs.sort(kind="stable")
            scope_ids, matches = np.divmod(
                pairs[np.diff(pairs, prepend=-1) > 0], len(self.ends)
            )
        offsets = scope_ids.searchsorted(np.arange(len(scopes) + 1))
        if selector.every:
            return pa.ListArray.from_arrays(offsets, self.read(matches, selector.read))
        has_match = np.diff(offsets) > 0
        first_values = self.read(matches[offsets[:-1][has_match]], selector.read)
        return first_values.take(pa.array(has_match.cumsum() - 1, mask=~has_match))

    def _parents(self, elements: np.ndarray) -> np.ndarray:
        """Return each element's parent: the nearest preceding start tag one level up."""
        parents = self.bounds[self.bounds.searchsorted(elements) - 1]
        depths = self.depth[elements]
        for depth in np.unique(depths[depths > 0]):
            candidates = self.starts[self.depth[self.starts] == depth - 1]
            parents[depths == depth] = candidates[
                candidates.searchsorted(elements[depths == depth]) - 1
            ]
        return parents
