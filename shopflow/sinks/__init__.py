"""Writers: CSV, versioned keyed tables, published copies, message envelopes."""
