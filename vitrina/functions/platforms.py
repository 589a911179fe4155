"""Which platform a listing record belongs to, decided by the folder its file
was saved in, and which listing price column a platform uses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folder of a saved output file -> platform of its records.  DNS records saved
# in the citilink folder count as citilink; only dns/res is tagged dns.
FOLDER_PLATFORMS = {
    "avito": "avito",
    "avito/res": "avito",
    "ozon": "ozon",
    "ozon/res": "ozon",
    "ozon/results": "ozon",
    "wildberries": "wildberries",
    "wildberries/res": "wildberries",
    "selenium/electronics-stores": "citilink",
    "selenium/electronics-stores/res": "citilink",
    "dns/res": "dns",
}

# Folders the classification job scans: each platform folder and its res/
# subfolder.  ozon/results and dns/res are not among them.
SCANNED_FOLDERS = (
    "avito", "avito/res",
    "ozon", "ozon/res",
    "wildberries", "wildberries/res",
    "selenium/electronics-stores", "selenium/electronics-stores/res",
)

PLATFORMS = ("avito", "ozon", "wildberries", "citilink", "dns")


def folders_of(platform: str) -> list[str]:
    return [f for f, p in FOLDER_PLATFORMS.items() if p == platform]


def platform_of(folder: Column | str = "folder") -> Column:
    """Platform tag of a folder; NULL for folders no site writes to."""
    col = F.col(folder) if isinstance(folder, str) else folder
    expr = None
    for platform in PLATFORMS:
        cond = col.isin(folders_of(platform))
        expr = F.when(cond, F.lit(platform)) if expr is None else expr.when(cond, F.lit(platform))
    return expr


def listing_price(platform: Column | str = "platform") -> Column:
    """The price a listing is shown at: ``price_sell`` on wildberries, else ``price``."""
    col = F.col(platform) if isinstance(platform, str) else platform
    return F.when(col == "wildberries", F.col("price_sell")).otherwise(F.col("price"))
