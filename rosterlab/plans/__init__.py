"""Job registry: this package's public functions whose first parameters are `spark` and `data_dir`."""

import inspect
import pkgutil
from importlib import import_module

JOBS = {
    name: function
    for module in pkgutil.iter_modules(__path__, f"{__name__}.")
    for name, function in inspect.getmembers(
        import_module(module.name), inspect.isfunction
    )
    if name[0] != "_"
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}

globals().update(JOBS)
__all__ = sorted(JOBS)
