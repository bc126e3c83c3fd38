"""Standard licence notice templates by family, and hard negatives for training."""

UNKNOWN = "unknown"

TEMPLATES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "MIT": (
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software.",
        "SPDX-License-Identifier: MIT",
    ),
    "BSD": (
        "Licensed under the BSD 2-Clause License.",
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "GPL": (
        "Licensed under the GNU General Public License, version 2.",
        "Licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License.",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL-2.1",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "Licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "Dedicated to the public domain under CC0 1.0 Universal.",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of "
        "the publisher.",
        "Unauthorized copying of this file is strictly prohibited.",
    ),
}

# Notices that start with the first prefix get a variant for each of the others.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
    "This project is published under the terms of",
)

# Sentences that share vocabulary with notices but don't belong to any licence family above.
HARD_NEGATIVES = (
    "You need a valid driving license to rent a car.",
    "The bar is licensed to sell wine and beer.",
    "Licensed under the terms of a separate agreement with the vendor.",
    "Released under the Example Community License, version 1.",
    "This work is licensed under a custom research license.",
    "The prisoner was released under strict conditions.",
    "The study was carried out at MIT and published last year.",
    "Wir gehen mit den Kindern in den Park.",
    "The Apache people live in the southwest of the country.",
    "Install the Apache web server, version 2.4, and copy this file.",
    "The general public may use the library free of charge.",
    "A gnu is a large antelope.",
    "All seats are reserved, and all rights of the passengers are listed below.",
    "The creative team met in the commons.",
    "Version 4.0 of the software is available under the downloads tab.",
    "Permission was granted to any person who asked for a copy.",
    "The source of the river is in the public park.",
    "Send it to the publisher and cc the editor by Monday.",
)
