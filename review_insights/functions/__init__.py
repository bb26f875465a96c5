"""Column functions: money arithmetic, text judgments, seeded draws and text generation."""
