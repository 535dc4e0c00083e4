"""Extract the main text of web pages with boosted trees over their DOM nodes."""
