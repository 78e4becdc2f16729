"""DataFrame transformations.

`frames`, `ordered`, `stretches`, `trailing` and `json_objects` are generic building blocks that stay
parallel under key skew. The other modules use them to implement the domain logic.
"""
