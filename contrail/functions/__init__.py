"""Column expressions: timestamps and calendar keys, report labels, exact rounding."""
