"""Table schemas for the text corpus."""

from soundmart.schema import BIGINT, INT, TEXT, Table

DOCUMENTS = Table(
    "documents",
    {"doc_id": BIGINT, "text": TEXT, "lang": TEXT, "source": TEXT, "n_chars": BIGINT},
    key=("doc_id",),
)
LABELS = Table(
    "labels", {"doc_id": BIGINT, "quality": INT, "toxic": INT}, key=("doc_id",)
)
BENCHMARK = Table("benchmark", {"item_id": BIGINT, "text": TEXT})
PAGES = Table("pages", {"page_id": BIGINT, "url": TEXT, "html": TEXT}, key=("page_id",))
