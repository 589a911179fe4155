"""SQL fragments shared by the jobs' result queries.

The result queries restate what each job returns in plain SQL over the
input tables registered as views under their names.  They run on a
single-node SQL engine in the test suite and are compared with the Spark
results.
"""

# Platform of a listing record by its folder.
PLATFORM_CASE = """CASE
    WHEN folder IN ('avito', 'avito/res') THEN 'avito'
    WHEN folder IN ('ozon', 'ozon/res', 'ozon/results') THEN 'ozon'
    WHEN folder IN ('wildberries', 'wildberries/res') THEN 'wildberries'
    WHEN folder IN ('selenium/electronics-stores', 'selenium/electronics-stores/res') THEN 'citilink'
    WHEN folder = 'dns/res' THEN 'dns'
  END"""

SCANNED_IN = """folder IN ('avito', 'avito/res', 'ozon', 'ozon/res', 'wildberries', 'wildberries/res',
                 'selenium/electronics-stores', 'selenium/electronics-stores/res')"""


def segment_case(price: str, platform: str, name: str) -> str:
    """CASE expression of the rule segment for already NULL-defaulted inputs."""
    ln = f"lower({name})"
    def any_of(words):
        return " OR ".join(f"contains({ln}, '{w}')" for w in words)
    luxury = any_of(("rtx 4090", "rtx 5090", "i9", "ryzen 9", "премиум"))
    premium = any_of(("rtx 4080", "rtx 5080", "i7", "gaming", "игровой"))
    budget = any_of(("бюджетный", "эконом", "office", "офисный", "celeron", "i3"))

    def by(mid, prem, lux):
        return (f"CASE WHEN {price} >= {lux} THEN 'Люкс' WHEN {price} >= {prem} THEN 'Премиум' "
                f"WHEN {price} >= {mid} THEN 'Средний' ELSE 'Бюджетный' END")
    return f"""CASE
    WHEN {price} = 0 AND {name} <> '' THEN
      CASE WHEN {luxury} THEN 'Люкс' WHEN {premium} THEN 'Премиум' WHEN {budget} THEN 'Бюджетный'
           ELSE 'Средний' END
    WHEN {price} < 0 THEN 'Средний'
    WHEN {platform} = 'avito' THEN {by(10000000, 30000000, 100000000)}
    WHEN {platform} = 'citilink' THEN {by(40000, 100000, 300000)}
    WHEN {platform} = 'wildberries' THEN {by(30000, 80000, 200000)}
    ELSE {by(50000, 150000, 500000)}
  END"""


def confidence_case(price: str, name: str) -> str:
    ln = f"lower({name})"
    words = ("rtx 4090", "rtx 5090", "i9", "ryzen 9", "премиум", "rtx 4080", "rtx 5080", "i7",
             "gaming", "игровой", "бюджетный", "эконом", "office", "офисный", "celeron", "i3")
    hit = " OR ".join(f"contains({ln}, '{w}')" for w in words)
    return f"""CASE
    WHEN {price} = 0 AND {name} <> '' THEN CASE WHEN {hit} THEN 0.7 ELSE 0.5 END
    WHEN {price} < 0 THEN 0.5
    ELSE 0.9
  END"""
