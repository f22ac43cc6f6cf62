"""Phrases and notice templates that identify common licenses, as (label, text) pairs."""

# Phrases that identify a license when their words appear consecutively.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

# Common short-form notices, and the distinctive sentence from each license's standard header.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache", "Apache License, Version 2.0"),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    ("bsd", "SPDX-License-Identifier: BSD"),
    ("bsd", "under the BSD license"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution License"),
    ("cc-by-nc", "licensed under CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "licensed under CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gfdl", "GNU Free Documentation License"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    ("gpl", "licensed under the GNU General Public License"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mit", "released under the MIT License"),
    ("mit", "distributed under the terms of the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "reserved",
        "No part of this publication may be reproduced or transmitted in any form or by any means without the prior "
        "written permission of the publisher",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
