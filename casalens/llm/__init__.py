"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and encoding."""

from casalens.session import register_module_by_value

register_module_by_value(__name__)
