"""MLlib models for pay, job categories, market segments and topics."""
