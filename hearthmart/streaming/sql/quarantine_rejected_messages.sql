SELECT msg_offset, n_bytes, reason FROM routed_messages WHERE reason IS NOT NULL
