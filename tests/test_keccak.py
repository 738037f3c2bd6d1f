import pandas as pd

from chainlens.constants import PURCHASE_TOPIC
from chainlens.functions.keccak import checksum_series, keccak256


def test_empty_message_digest():
    assert keccak256(b"").hex() == "c5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470"


def test_purchase_topic_is_event_signature_hash():
    sig = b"PurchaseMade(address,uint256,uint256,uint256,uint256)"
    assert "0x" + keccak256(sig).hex() == PURCHASE_TOPIC


def test_multi_block_message():
    # 200 bytes spans two 136-byte blocks; equal-length batching must agree with one-by-one hashing.
    import numpy as np

    from chainlens.functions.keccak import keccak256_equal_length

    msgs = [bytes([i]) * 200 for i in range(3)]
    batch = keccak256_equal_length(np.frombuffer(b"".join(msgs), dtype=np.uint8).reshape(3, 200))
    assert [bytes(r).hex() for r in batch] == [keccak256(m).hex() for m in msgs]


def test_eip55_examples_any_input_case():
    got = checksum_series(
        pd.Series(
            [
                "0x5aaeb6053f3e94c9b9a09f33669435e7ef1beaed",
                "0xFB6916095CA1DF60BB79CE92CE3EA74C37C5D359",
                "0xdbf03b407c01e7cd3cbea99509d93f8dddc8c6fb",
                "0x12",
                None,
            ]
        )
    ).tolist()
    assert got[:3] == [
        "0x5aAeb6053F3E94C9b9A09f33669435E7Ef1BeAed",
        "0xfB6916095ca1df60bB79Ce92cE3Ea74c37c5d359",
        "0xdbF03B407c01E7cD3CBea99509d93f8DDDC8C6FB",
    ]
    assert got[3] is None and got[4] is None
