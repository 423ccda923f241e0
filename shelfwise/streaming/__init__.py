"""Structured Streaming jobs: the chat session fold, the fair ledger and the
shop report load, each restartable from its checkpoint with the same final
result as its batch twin."""
