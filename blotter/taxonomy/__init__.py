"""The shared offense taxonomy: seven categories, a severity from 1 to 10, and plain-language titles."""
