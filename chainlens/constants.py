"""Fixed values of the store contract and of the indexer's metrics."""

from decimal import Decimal

# The store contract, its purchase event topic (Keccak-256 of
# "PurchaseMade(address,uint256,uint256,uint256,uint256)") and its owner.
STORE_ADDRESS = "0x92100b6595406af7ad30d9cb4bd0cd8b6bd43260"
PURCHASE_TOPIC = "0xbc12ce2188d8f4f5697747bab005ce3b352429cbfea162e69b15c06eadcc3cbf"
STORE_OWNER = "0x3d66e4adfa2e59fde2eff85da8ae767026ff5dc6"

# Product ids the contract sells; any other id is rejected by the contract.
MIN_PRODUCT_ID = 1
MAX_PRODUCT_ID = 5

# Seed catalog the database starts with: (product_id, name, base_price_wei).
SEED_PRODUCTS = [
    (1, "Coffee", Decimal("1000000000000000")),
    (2, "Sandwich", Decimal("5000000000000000")),
    (3, "Pizza", Decimal("10000000000000000")),
    (4, "Burger", Decimal("8000000000000000")),
    (5, "Salad", Decimal("6000000000000000")),
]

# The indexer scans at most this many blocks per pass (an inclusive range of 101).
RANGE_WIDTH = 101

# Default upper bounds of the duration histograms (the metrics client's defaults).
DURATION_BUCKETS = [
    0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0,
    float("inf"),
]

# Dashboard thresholds for the lag colour, in blocks.
LAG_YELLOW = 5
LAG_RED = 10

# Scrape interval of the metric samples, in seconds.
SCRAPE_SECONDS = 15

# Fixed instance names the scraper gives each job's target.
JOB_INSTANCE_NAMES = {"indexer": "blockchain-indexer", "geth": "geth-devnet"}

# Metric names written by the indexer.
EVENTS_COUNTER = "indexer_events_indexed_total"
BLOCKS_COUNTER = "indexer_blocks_processed_total"
CHAIN_HEAD_GAUGE = "indexer_chain_head"
CURRENT_BLOCK_GAUGE = "indexer_current_block"
LAG_GAUGE = "indexer_lag_blocks"
FETCH_HISTOGRAM = "indexer_index_duration_seconds"
WRITE_HISTOGRAM = "indexer_db_write_duration_seconds"

# Width, in blocks, of the block buckets used to split chain-ordered scans into
# bounded window partitions (see operators.sequence).
BLOCK_BUCKET = 1000
