"""PII detection: regular expressions for structured PII and a skip-chain conditional random field for the rest."""
