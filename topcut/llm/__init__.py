"""Text corpus preparation for language model training. The core library does not depend on it."""
